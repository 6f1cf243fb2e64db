import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from tidewatch.sources.tables import REQUEST_EVENTS, read_table
from tidewatch.streaming import alerts

UTC = dt.timezone.utc
T0 = 1709251200


def _messages(spark, rows):
    # Request messages made up for the test: (entry, minute, latency).
    return spark.createDataFrame([
        (i, "search", dt.datetime.fromtimestamp(T0 + 60 * minute, UTC),
         f'{{"host": "h{i}", "request": "GET /a HTTP/1.0", "timestamp": "{T0 + 60 * minute + 5}", "latency": "{latency}"}}')
        for i, minute, latency in rows], REQUEST_EVENTS).coalesce(1)


def _run(spark, tables, out):
    rows = alerts.stream_alerts(spark, tables, out).orderBy("started_at").collect()
    return [((r.started_at.timestamp() - T0) / 60, r.ended_at and (r.ended_at.timestamp() - T0) / 60, r.points)
            for r in rows]


def test_late_and_repeated_messages_correct_alerts(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    source = os.path.join(tables, "request_events.parquet")
    policy = read_table(spark, os.path.join(data_dir(), "sf0.001"), "scaling_policy")
    policy.withColumn("slo_p95_ms", F.lit(100.0)).write.parquet(os.path.join(tables, "scaling_policy.parquet"))
    _messages(spark, [(1, 0, 500), (2, 2, 500)]).write.mode("append").parquet(source)
    assert _run(spark, tables, out) == [(0, 1, 1), (2, None, 1)]
    # A late message joins both alerts, a repeated one adds nothing, a quiet minute closes the alert.
    _messages(spark, [(3, 1, 900), (2, 2, 500), (4, 3, 5)]).write.mode("append").parquet(source)
    assert _run(spark, tables, out) == [(0, 3, 3)]
    # Late fast messages withdraw the first minute.
    _messages(spark, [(i, 0, 1) for i in range(10, 60)]).write.mode("append").parquet(source)
    assert _run(spark, tables, out) == [(1, 3, 2)]
    assert _run(spark, tables, out) == [(1, 3, 2)]


def test_backlog_is_judged_once(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    policy = read_table(spark, os.path.join(data_dir(), "sf0.001"), "scaling_policy")
    policy.withColumn("slo_p95_ms", F.lit(100.0)).write.parquet(os.path.join(tables, "scaling_policy.parquet"))
    for entry in range(4):
        _messages(spark, [(entry, 0, 500)]).write.mode("append").parquet(os.path.join(tables, "request_events.parquet"))
    assert _run(spark, tables, out) == [(0, None, 4)]
    assert len([name for name in os.listdir(os.path.join(out, "minutes")) if name.startswith("batch_id=")]) == 1


def test_alerts_match_sql(spark):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_dir(), folder)
        got = alerts.stream_alerts(spark, tables)
        expected = duck(tables).execute(alerts.STREAM_ALERTS_SQL)
        assert [d[0] for d in expected.description] == got.columns
        assert_same_rows(got.collect(), expected.fetchall())
