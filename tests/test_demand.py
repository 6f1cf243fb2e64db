import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from tidewatch.plans import capacity, demand
from tidewatch.sources.tables import read_table

UTC = dt.timezone.utc
ORIGIN = dt.datetime(2024, 3, 22, tzinfo=UTC)


def test_visits_split_only_after_longer_pauses(spark, scratch):
    # Requests made up for the test; the second pause is exactly half an hour.
    t0 = dt.datetime(2024, 3, 1, 0, 20, tzinfo=UTC)
    rows = [("Host.example" if i % 2 else "hOST.example", t0 + dt.timedelta(seconds=s), "GET / HTTP/1.0", 200 + 200 * (i == 1), b, "shop")
            for i, (s, b) in enumerate([(0, 5), (0, 5), (1800, -1), (3601, 7), (3700, 1)])]
    schema = read_table(spark, os.path.join(data_dir(), "sf0.001"), "access_log").schema
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "access_log.parquet"))
    got = demand.client_sessions(spark, scratch).orderBy("started_at").collect()
    assert [(r.client, r.requests, r.errors, r.bytes) for r in got] == [("host.example", 3, 1, 10), ("host.example", 2, 0, 8)]


def test_visits_of_odd_rows(spark, scratch):
    # Requests made up for the test: no host, no time, no status or size, a repeated row and one from before 1970.
    t0 = dt.datetime(2024, 3, 1, 0, 20, 0, 250, tzinfo=UTC)
    late = t0 + dt.timedelta(seconds=1800, microseconds=1)
    rows = [("a", t0, "", None, None, "shop"), ("a", late, "", 500, 3, "shop"), ("a", late, "", 500, 3, "shop"), ("a", None, "", 404, 2, "shop"),
            ("a", None, "", 200, 2, "shop"), (None, t0, "", 200, 1, "shop"), ("A", t0, "", 200, 1, None),
            ("a", dt.datetime(1969, 12, 31, 23, 59, tzinfo=UTC), "", 200, 1, "shop")]
    schema = read_table(spark, os.path.join(data_dir(), "sf0.001"), "access_log").schema
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "access_log.parquet"))
    visits = demand.client_sessions(spark, scratch)
    got = {(r.site, r.client, r.year): tuple(r)[3:] for r in visits.where("started_at is null or year(started_at) < 2024").select(
        "site", "client", F.year("started_at").alias("year"), "requests", "errors", "bytes").collect()}
    assert got == {("shop", "a", None): (2, 1, 4), ("shop", "a", 1969): (1, 0, 1)}
    times = F.unix_micros("ended_at") - F.lit(int(t0.timestamp()) * 1_000_000)
    got = visits.where("year(started_at) = 2024").select("site", "client", times, "requests", "errors", "bytes").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("shop", "a", 250, 1, 0, 0), ("shop", "a", 1_800_000_251, 2, 2, 6), ("shop", None, 250, 1, 0, 1), (None, "a", 250, 1, 0, 1)]))


def test_visits_send_on_only_what_they_need(spark):
    plan = demand.client_sessions(spark, os.path.join(data_dir(), "sf0.001"))._jdf.queryExecution().optimizedPlan()
    windows = [line for line in plan.toString().splitlines() if "Window [" in line]
    assert len(windows) == 2 and not any("_bucket" in line or "_to" in line for line in windows)


def test_weekly_forecast_beats_repeating_last_week(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    rows = demand.weekly_load_forecast(spark, tables).toPandas()
    hours = read_table(spark, tables, "access_log").groupBy(
        "site", (F.unix_timestamp("timestamp") / 3600).cast("long").alias("hour")).count().toPandas()
    start = int(ORIGIN.timestamp()) // 3600
    assert len(rows) == 168 * rows["site"].nunique()
    assert ((0 <= rows["lower"]) & (rows["lower"] <= rows["forecast"]) & (rows["forecast"] <= rows["upper"])).all()
    for site, week in rows.groupby("site"):
        week = week.sort_values("timestamp")
        counts = hours[hours["site"] == site].set_index("hour")["count"]
        actual = week["actual"].to_numpy(dtype=float)
        last_week = np.array([counts.get(start - 168 + i, 0) for i in range(168)])
        past = np.array([counts.get(start - 504 + i, 0) for i in range(504)])
        error, naive = (math.sqrt(np.nanmean((x - actual) ** 2)) for x in (week["forecast"].to_numpy(), last_week))
        assert error <= 1.05 * naive
        assert ((week["lower"] <= actual) & (actual <= week["upper"]))[~np.isnan(actual)].mean() >= 0.8
        assert (week["upper"] - week["lower"]).mean() <= 1.25 * (np.quantile(past, 0.975) - np.quantile(past, 0.025))


def _replay(ticks, policy, strategy):
    """Plain loop over one deployment's ticks: ticks, replica hours, short ticks, unserved load, changes."""
    slow = fast = ticks[0].window_rps
    count, last_down, judged = 1, None, []
    for i in range(1, len(ticks)):
        load = ticks[i].window_rps
        forecast = {"naive": ticks[i - 1].window_rps, "baseline": 0.7 * slow + 0.3 * fast}.get(strategy, 0.0)
        slow, fast = 0.98 * slow + 0.02 * load, 0.85 * fast + 0.15 * load
        needed = policy.min_replicas if load <= 0 else math.ceil(load / policy.capacity_rps)
        planned = policy.min_replicas if forecast <= 0 else math.ceil(forecast / policy.capacity_rps * (1 + policy.scale_buffer))
        missed = load != 0 and abs(load - forecast) / load > policy.deviation_tolerance
        want = needed if missed or strategy == "reactive" else planned
        want = policy.max_replicas if strategy == "static" else max(policy.min_replicas, min(want, policy.max_replicas))
        at = ticks[i].tick_at.timestamp()
        if want > count:
            count = want
        elif want < count and (last_down is None or at - last_down >= policy.cooldown_s - 1e-7):
            count, last_down = want, at
        if i + 1 < len(ticks):
            seconds = ticks[i + 1].tick_at.timestamp() - at
            judged.append((count, seconds, max(0.0, ticks[i + 1].window_rps - count * policy.capacity_rps)))
    return (len(judged), sum(r * s for r, s, _ in judged) / 3600, sum(m > 0 for _, _, m in judged),
            sum(m * s for _, s, m in judged), sum(a[0] != b[0] for a, b in zip(judged, judged[1:])))


def test_backtest_equals_plain_replay(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    policies = {r.service: r for r in read_table(spark, tables, "scaling_policy").collect()}
    ticks = read_table(spark, tables, "controller_ticks").dropDuplicates(["tick_id"]).orderBy("tick_at", "tick_id").collect()
    got = capacity.scaling_backtest(spark, tables).collect()
    deployments = {t.deployment for t in ticks}
    assert {(r.deployment, r.strategy) for r in got} == {
        (d, s) for d in deployments for s in ("naive", "baseline", "reactive", "static")}
    for row in got:
        own = [t for t in ticks if t.deployment == row.deployment]
        expected = _replay(own, policies[own[0].service], row.strategy)
        assert np.allclose(row[2:], expected, rtol=1e-7), row
