import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewatch.sources import events as ev
from tidewatch.sources.tables import REQUEST_EVENTS
from tidewatch.streaming import live

UTC = dt.timezone.utc


def _messages(spark, start, n):
    # Request messages made up for the test, one per second, with some re-sent copies.
    t0 = 1709251200
    rows = []
    for i in range(start, start + n):
        payload = (f'{{"host": "h{i % 3}", "request": "GET /p{i % 4} HTTP/1.0", "status": "{500 if i % 7 == 0 else 200}", '
                   f'"bytes": "{i * 10}", "timestamp": "{t0 + i}.25", "latency": "{i % 50}"}}')
        rows.append((i, "svc", dt.datetime.fromtimestamp(t0 + i, UTC), payload))
    return spark.createDataFrame(rows, REQUEST_EVENTS)


def test_ingest_survives_restart_and_redelivery(spark, scratch):
    tables = os.path.join(scratch, "tables")
    src = os.path.join(tables, "request_events.parquet")
    out = os.path.join(scratch, "out")
    _messages(spark, 0, 40).write.mode("append").parquet(src)
    live.stream_ingest(spark, tables, out)
    _messages(spark, 40, 40).write.mode("append").parquet(src)
    _messages(spark, 30, 20).write.mode("append").parquet(src)  # re-delivered block
    final = live.stream_ingest(spark, tables, out)
    batch = ev.upsert(ev.normalize(_messages(spark, 0, 80)))
    cols = [*ev.IDENTITY, *ev.POINT_FIELDS]
    assert sorted(final.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert final.count() == 80


def sliding_windows(spark, tables):
    """The sliding load over all stored messages at once."""
    points = ev.upsert(ev.normalize(spark.read.parquet(os.path.join(tables, "request_events.parquet"))))
    return live.sliding_load(live.window_sums(points, live.LOAD_SUMS, 30, 10))


def test_windows_equal_batch(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _messages(spark, 0, 120).write.parquet(os.path.join(tables, "request_events.parquet"))
    got = live.stream_sliding_load(spark, tables, os.path.join(scratch, "sliding"))
    assert sorted(got.collect()) == sorted(sliding_windows(spark, tables).collect())
    assert got.agg(F.sum("requests")).first()[0] == 3 * 120


def _bursty(spark, n_files):
    # Made-up messages: bursts of load separated by silent minutes, delivered in several files.
    t0 = 1709251200
    rows, eid = [], 0
    for burst in range(n_files):
        start = t0 + burst * 400
        for i in range(60 + 40 * burst):
            eid += 1
            ts = start + i * (0.25 if burst % 2 == 0 else 1.5)
            payload = f'{{"host": "h{eid % 5}", "request": "GET /x{eid % 3} HTTP/1.0", "timestamp": "{ts:.3f}", "latency": "{eid % 90}"}}'
            rows.append((eid, "svc", dt.datetime.fromtimestamp(int(ts), UTC), payload))
    return rows


def test_stream_scaling_equals_batch_replay(spark, scratch):
    from tidewatch.operators import capacity as cap

    tables = os.path.join(scratch, "tables")
    rows = _bursty(spark, 4)
    cut = len(rows) // 3
    for part in (rows[:cut], rows[cut: 2 * cut], rows[2 * cut:]):
        spark.createDataFrame(part, REQUEST_EVENTS).write.mode("append").parquet(os.path.join(tables, "request_events.parquet"))
    policy = spark.createDataFrame([("svc", 0.5, 0.1, 0.15, 1, 10, 60, 300.0, 10, 30)],
                                   "service string, capacity_rps double, scale_buffer double, deviation_tolerance double, "
                                   "min_replicas int, max_replicas int, cooldown_s int, slo_p95_ms double, "
                                   "decision_period_s int, window_s int")
    policy.write.parquet(os.path.join(tables, "scaling_policy.parquet"))
    got = live.stream_scaling(spark, tables, os.path.join(scratch, "scaling"))

    windows = sliding_windows(spark, tables)
    span = windows.groupBy("service").agg(F.min("window_end").alias("a"), F.max("window_end").alias("b"))
    ticks = span.select("service", F.explode(F.sequence("a", "b", F.expr("INTERVAL 10 SECONDS"))).alias("tick_at"))
    rows_b = ticks.join(windows.select("service", F.col("window_end").alias("tick_at"), "rps"), ["service", "tick_at"], "left")
    rows_b = rows_b.withColumn("demand", F.coalesce("rps", F.lit(0.0))).withColumn("forecast", F.col("demand"))
    rows_b = cap.with_desired(rows_b.join(policy, "service")).withColumn("tick_id", F.unix_micros("tick_at"))
    replay = cap.replay_cooldown(rows_b.select("tick_id", "service", "tick_at", "desired", "cooldown_s"), "service", "tick_at")
    expected = replay.join(rows_b.select("service", "tick_at", "demand"), ["service", "tick_at"])
    cols = ["service", "tick_at", "demand", "desired", "replicas", "action"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert len(a) == len(b) and a == b
    assert {r[5] for r in a} >= {"up", "down"}


def test_timers_decide_silent_ticks_and_status_follows_without_scaling_again(spark, scratch):
    # Made-up messages: one service falls silent while another one goes on.
    def messages(service, start, n, first):
        return [(first + i, service, dt.datetime.fromtimestamp(1709251200 + start + i, UTC),
                 f'{{"host": "h{i}", "timestamp": "{1709251200 + start + i}", "latency": "5"}}') for i in range(n)]

    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "scaling")
    policy = ("service string, capacity_rps double, scale_buffer double, deviation_tolerance double, min_replicas int, "
              "max_replicas int, cooldown_s int, slo_p95_ms double, decision_period_s int, window_s int")
    spark.createDataFrame([(s, 0.5, 0.1, 0.15, 1, 10, 60, 300.0, 10, 30) for s in "ab"], policy).write.parquet(
        os.path.join(tables, "scaling_policy.parquet"))
    seen = []
    for rows in (messages("a", 0, 60, 0) + messages("b", 0, 300, 100), messages("b", 2000, 60, 1000),
                 messages("b", 4000, 60, 2000), messages("b", 6000, 5, 3000)):
        spark.createDataFrame(rows, REQUEST_EVENTS).coalesce(1).write.mode("append").parquet(
            os.path.join(tables, "request_events.parquet"))
        final = live.stream_scaling(spark, tables, out)
        seen.append({r.service: r for r in live.stream_status(spark, tables, os.path.join(scratch, "status"), out).collect()})
    kept = spark.read.parquet(f"{out}/decisions").where("service = 'a' AND silent")
    assert kept.count() > 100 and kept.where("demand > 0 OR current_latency > 0").count() == 0
    assert final.where("service = 'a'").agg(F.max("tick_at")).first()[0] == dt.datetime(2024, 3, 1, 0, 1, 20)
    assert seen[-1]["b"].tick_at > seen[1]["b"].tick_at and seen[-1]["a"].tick_at == dt.datetime(2024, 3, 1, 0, 1, 20)


def test_restarted_streams_equal_one_run(spark, scratch):
    rows, tables = _bursty(spark, 4), {n: os.path.join(scratch, n) for n in ("whole", "parts")}
    policy = spark.createDataFrame([("svc", 0.5, 0.1, 0.15, 1, 10, 60, 300.0, 10, 30)],
                                   "service string, capacity_rps double, scale_buffer double, deviation_tolerance double, "
                                   "min_replicas int, max_replicas int, cooldown_s int, slo_p95_ms double, "
                                   "decision_period_s int, window_s int")
    for path in tables.values():
        policy.write.parquet(os.path.join(path, "scaling_policy.parquet"))

    def deliver(name, part):
        # One file for each delivery: files of one delivery have no order, and late messages are dropped.
        spark.createDataFrame(part, REQUEST_EVENTS).coalesce(1).write.mode("append").parquet(
            os.path.join(tables[name], "request_events.parquet"))

    jobs = (live.stream_scaling, live.stream_status, live.stream_tumbling_metrics)
    deliver("whole", rows)
    deliver("parts", rows[:len(rows) // 2])
    for job in jobs:
        job(spark, tables["parts"], os.path.join(scratch, "parts", job.__name__)).count()
    deliver("parts", rows[len(rows) // 2:])
    for job in jobs:
        one, two = (sorted(map(tuple, job(spark, tables[n], os.path.join(scratch, n, job.__name__)).collect())) for n in tables)
        assert one == two and len({r[:2] for r in two}) == len(two)


@pytest.mark.parametrize("job, checkpoint", [
    (live.stream_scaling, "window-checkpoint"),
    (live.stream_sliding_load, "checkpoint"),
    (live.stream_tumbling_metrics, "checkpoint"),
    (live.stream_status, "scaling/window-checkpoint"),
])
def test_backlog_of_small_files_is_read_in_one_batch(spark, scratch, job, checkpoint):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    for start in range(0, 200, 40):
        _messages(spark, start, 40).coalesce(1).write.mode("append").parquet(os.path.join(tables, "request_events.parquet"))
    policy = ("service string, capacity_rps double, scale_buffer double, deviation_tolerance double, min_replicas int, "
              "max_replicas int, cooldown_s int, slo_p95_ms double, decision_period_s int, window_s int")
    spark.createDataFrame([("svc", 0.5, 0.1, 0.15, 1, 10, 60, 300.0, 10, 30)], policy).write.parquet(
        os.path.join(tables, "scaling_policy.parquet"))
    assert job(spark, tables, out).count() > 0
    batches = [name for name in os.listdir(os.path.join(out, checkpoint, "commits")) if name.isdigit()]
    assert len(batches) <= 2  # the messages, and the windows that they close


def test_windows_are_closed_without_an_extra_batch_or_sorted_points(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    path = os.path.join(tables, "request_events.parquet")
    _messages(spark, 0, 1500).coalesce(1).write.parquet(path)
    before = spark.conf.get(live.CLOSING_BATCH)
    for job in (live.stream_sliding_load, live.stream_tumbling_metrics):
        rows = job(spark, tables, os.path.join(out, job.__name__))
        assert rows.count() == rows.select("service", "window_end").distinct().count() >= 150
        assert os.listdir(os.path.join(out, job.__name__, "checkpoint", "commits")).count("1") == 0
    assert spark.conf.get(live.CLOSING_BATCH) == before
    points = live.identity_points(spark.read.parquet(path), live.LOAD_SUMS)
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert points.columns == [*ev.IDENTITY, "latency"]


@pytest.mark.parametrize("job, checkpoints", [
    (live.stream_scaling, ["window-checkpoint", "checkpoint"]),
    (live.stream_tumbling_metrics, ["checkpoint"]),
    (live.stream_status, ["scaling/window-checkpoint", "scaling/checkpoint", "checkpoint"]),
])
def test_state_has_few_partitions_in_a_session_with_many(spark, scratch, job, checkpoints):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    _messages(spark, 0, 1500).coalesce(1).write.parquet(os.path.join(tables, "request_events.parquet"))
    policy = ("service string, capacity_rps double, scale_buffer double, deviation_tolerance double, min_replicas int, "
              "max_replicas int, cooldown_s int, slo_p95_ms double, decision_period_s int, window_s int")
    spark.createDataFrame([("svc", 0.5, 0.1, 0.15, 1, 10, 60, 300.0, 10, 30)], policy).write.parquet(
        os.path.join(tables, "scaling_policy.parquet"))
    before = spark.conf.get(live.PARTITIONS)
    spark.conf.set(live.PARTITIONS, "40")
    try:
        assert job(spark, tables, out).count() > 0
        assert spark.conf.get(live.PARTITIONS) == "40"
    finally:
        spark.conf.set(live.PARTITIONS, before)
    for checkpoint in checkpoints:
        partitions = [name for name in os.listdir(os.path.join(out, checkpoint, "state", "0")) if name.isdigit()]
        assert 0 < len(partitions) <= live.STATE_PARTITIONS < 40
