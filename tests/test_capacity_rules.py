import datetime as dt

from pyspark.sql import functions as F

from tidewatch.operators import capacity as cap
from tidewatch.plans import capacity

UTC = dt.timezone.utc


def test_proactive_keeps_double_order(spark):
    df = spark.createDataFrame([(2500.0, 50.0, 0.1, 1), (0.0, 50.0, 0.1, 2), (-1.0, 50.0, 0.1, 3)],
                               "f double, c double, k double, lo int")
    got = [r[0] for r in df.select(cap.proactive_replicas(F.col("f"), F.col("c"), F.col("k"), F.col("lo"))).collect()]
    assert got == [56, 2, 3]


def test_reactive_and_deviation(spark):
    df = spark.createDataFrame([(120.0, 100.0), (0.0, 5.0), (100.0, 100.0)], "d double, f double")
    rows = df.select(
        cap.reactive_replicas(F.col("d"), F.lit(50.0), F.lit(1)).alias("r"),
        cap.relative_deviation(F.col("d"), F.col("f")).alias("dev"),
    ).collect()
    assert [r.r for r in rows] == [3, 1, 2]
    assert abs(rows[0].dev - 20.0 / 120.0) < 1e-12 and rows[1].dev is None and rows[2].dev == 0.0


def _ticks(spark, desired, cooldown_s=60, start=None):
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(i, "d1", t0 + dt.timedelta(seconds=10 * i), d, cooldown_s) for i, d in enumerate(desired)]
    return spark.createDataFrame(rows, "tick_id bigint, deployment string, tick_at timestamp, desired int, cooldown_s int")


def test_cooldown_trace(spark):
    # ticks every 10 s; cooldown 60 s between scale-downs; the first scale-down is immediate
    desired = [3, 2, 1, 5, 1, 1, 1, 1, 1, 1, 1, 4, 4]
    out = cap.replay_cooldown(_ticks(spark, desired), "deployment", "tick_at").orderBy("tick_id").collect()
    assert [r.action for r in out] == ["up", "down", "held", "up", "held", "held", "held", "down", "none",
                                      "none", "none", "up", "none"]
    assert [r.replicas for r in out] == [3, 2, 2, 5, 5, 5, 5, 1, 1, 1, 1, 4, 4]


def test_cooldown_resumes_from_state(spark):
    desired = [1] * 10
    df = _ticks(spark, desired).withColumn("start_replicas", F.lit(4)).withColumn(
        "start_last_down", F.lit(dt.datetime(2024, 3, 1, 0, 0, 30, tzinfo=UTC)).cast("timestamp"))
    out = cap.replay_cooldown(df, "deployment", "tick_at").orderBy("tick_id").collect()
    # tick 9 (90 s) is the first at least 60 s after the stored scale-down at 30 s
    assert [r.action for r in out] == ["held"] * 9 + ["down"]


def test_strategies_replay_like_single_counts(spark):
    ticks = _ticks(spark, [3, 2, 1, 5, 1, 1, 1, 1, 1, 1, 1, 4, 4]).withColumns({"eager": F.col("desired") * 2, "fixed": F.lit(3)})
    both = cap.replay_cooldown(ticks, "deployment", "tick_at", strategies=("eager", "fixed")).orderBy("tick_id").collect()
    for name in ("eager", "fixed"):
        alone = cap.replay_cooldown(ticks.withColumn("desired", F.col(name)), "deployment", "tick_at").orderBy("tick_id").collect()
        assert [r[name] for r in both] == [r.replicas for r in alone]


def test_backtest_of_odd_ticks(spark, scratch):
    # A made-up controller log: repeated ticks, an unknown rate, a service without policy and a deployment with one tick.
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rates = [5.0, 9.0, 2.0, None, 20.0, 0.0, 1.0, 6.0]
    ticks = [(i, "d", "s", t0 + dt.timedelta(minutes=i), rate, 10.0, 1) for i, rate in enumerate(rates)]
    ticks += [*ticks[2:5], (90, "e", "none", t0, 1.0, 1.0, 1), (91, "e", "none", t0, 1.0, 1.0, 1), (92, "f", "s", t0, 1.0, 1.0, 1)]
    spark.createDataFrame(ticks, "tick_id bigint, deployment string, service string, tick_at timestamp, window_rps double, "
                                 "mean_latency_ms double, replicas_running int").write.parquet(f"{scratch}/controller_ticks.parquet")
    spark.createDataFrame([("s", 1.0, 0.1, 0.5, 1, 12, 90, 300.0, 10, 30)],
                          "service string, capacity_rps double, scale_buffer double, deviation_tolerance double, min_replicas int, "
                          "max_replicas int, cooldown_s int, slo_p95_ms double, decision_period_s int, window_s int"
                          ).write.parquet(f"{scratch}/scaling_policy.parquet")
    backtest = capacity.scaling_backtest(spark, scratch)
    got = {r.strategy: [r.ticks, round(r.replica_hours * 60), r.short_ticks, r.unserved, r.changes] for r in backtest.collect()}
    assert got == {"naive": [5, 34, 2, 1320.0, 3], "baseline": [5, 38, 1, 840.0, 2], "reactive": [5, 35, 2, 780.0, 2],
                   "static": [5, 60, 1, 480.0, 0]}
    # A tick's four strategies are replayed in one row, which becomes four only afterwards.
    plan = backtest._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate inline") < plan.index("FlatMapGroupsInPandas")


def test_health_rules(spark):
    df = spark.createDataFrame([(120.0, 2, 600.0), (90.0, 2, 250.0), (20.0, 2, None), (60.0, 2, 10.0)],
                               "rps double, r int, lat double")
    h = cap.health(F.col("rps"), F.col("r"), F.lit(50.0), F.col("lat"))
    rows = df.select(*[c.alias(n) for n, c in h.items()]).collect()
    assert [r.status for r in rows] == ["OVERLOAD (SCALING UP)", "HEAVY LOAD", "UNDERUTILIZED (SCALING DOWN)", "HEALTHY"]
    assert [r.load_band for r in rows] == ["red", "amber", "blue", "blue"]
    assert [r.latency_level for r in rows] == ["critical", "warning", None, "normal"]


def test_desired_stays_within_limits_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(
        st.tuples(
            st.floats(min_value=0, max_value=1e5, allow_nan=False),
            st.floats(min_value=-10, max_value=1e5, allow_nan=False),
            st.integers(min_value=1, max_value=5),
            st.integers(min_value=5, max_value=50),
        ),
        min_size=1, max_size=40,
    )

    @settings(max_examples=5, deadline=None)
    @given(rows_strategy)
    def check(rows):
        df = spark.createDataFrame(
            [(d, f, 50.0, 0.1, 0.15, lo, hi) for d, f, lo, hi in rows],
            "demand double, forecast double, capacity_rps double, scale_buffer double, "
            "deviation_tolerance double, min_replicas int, max_replicas int",
        )
        for r in cap.with_desired(df).collect():
            assert r.min_replicas <= r.desired <= r.max_replicas
            assert r.mode == (cap.REACTIVE if r.is_anomaly else cap.PROACTIVE)

    check()


def test_every_tick_has_a_scaling_state(spark, scratch):
    # A made-up controller log: a normal start, overload, idleness, a sudden jump and a slow minute.
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rates = [5.0, 5.0, 9.0, 9.0, 1.0, 1.0, 1.0, 20.0, 20.0]
    ticks = [(i, "d", "s", t0 + dt.timedelta(minutes=i), rate, 10.0, 10) for i, rate in enumerate(rates)]
    spark.createDataFrame(ticks, "tick_id bigint, deployment string, service string, tick_at timestamp, window_rps double, "
                                 "mean_latency_ms double, replicas_running int").write.parquet(f"{scratch}/controller_ticks.parquet")
    spark.createDataFrame([("s", 1.0, 0.1, 30.0, 1, 30, 90, 300.0, 10, 30)],
                          "service string, capacity_rps double, scale_buffer double, deviation_tolerance double, min_replicas int, "
                          "max_replicas int, cooldown_s int, slo_p95_ms double, decision_period_s int, window_s int"
                          ).write.parquet(f"{scratch}/scaling_policy.parquet")
    slow = [(t0 + dt.timedelta(minutes=8, seconds=k), "s", "api_requests", "/", "GET", "200", "h", "latency", 900.0) for k in range(3)]
    spark.createDataFrame(slow, "time timestamp, bucket string, measurement string, endpoint string, method string, status string, "
                                "host string, field string, value double").write.parquet(f"{scratch}/metric_fields.parquet")
    rows = {r.tick_id: r for r in capacity.scaling_states(spark, scratch).collect()}
    assert [rows[i].state for i in range(len(rates))] == [
        "STABLE", "STABLE", "SCALING_UP", "SCALING_UP", "SCALING_DOWN", "STABLE", "SCALING_DOWN", "SCALING_UP", "PANIC"]
    assert not rows[0].forecast_miss and rows[8].slo_breach
