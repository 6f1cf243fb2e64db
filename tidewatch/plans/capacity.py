"""Capacity jobs over the controller tick log and the per-service scaling policy.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The SQL
constants state the same results in plain SQL over the stored tables; the tests
compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bucket_start, utc_date
from tidewatch.operators import capacity as cap
from tidewatch.operators.features import with_baseline
from tidewatch.plans.monitor import slo_windows
from tidewatch.session import ensure_utc
from tidewatch.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "controller_ticks"), read_table(spark, tables_dir, "scaling_policy")


def decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks, policy = _inputs(spark, tables_dir)
    return cap.with_desired(cap.decision_rows(ticks, policy))


def replicas_proactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica count the forecast (previous tick's rate) asks for, with buffer, unclamped."""
    return decisions(spark, tables_dir).select("tick_id", "deployment", "tick_at", "forecast", "proactive")


def replicas_reactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica count current demand needs without buffer, unclamped (the fallback rule)."""
    return decisions(spark, tables_dir).select("tick_id", "deployment", "tick_at", "demand", "reactive")


def forecast_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative forecast miss per tick and whether it exceeds the service's tolerance."""
    return decisions(spark, tables_dir).select("tick_id", "demand", "forecast", "deviation", "is_anomaly")


def replicas_desired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proactive or fallback count per tick, clamped to the service's replica limits."""
    return decisions(spark, tables_dir).select("tick_id", "deployment", "tick_at", "mode", "desired")


def scaling_decision_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decisions(spark, tables_dir)
    return cap.replay_cooldown(d, "deployment", "tick_at", carry=("service",))


def scaling_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica count per deployment over time: up at once, down only after the cooldown."""
    return scaling_decision_rows(spark, tables_dir).drop("service")


def scaling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and unserved load of four scaling strategies over each deployment's recorded load.

    'naive' forecasts with the previous tick's rate, 'baseline' with the exponential
    baseline of all earlier ticks, 'reactive' follows current demand and 'static' keeps the
    maximum. The count after a tick has to carry the next tick's rate until that tick; a
    deployment's last tick is not judged.
    """
    ticks, policy = _inputs(spark, tables_dir)
    along = Window.partitionBy("deployment").orderBy("tick_at", "tick_id")
    next_at = F.lead("tick_at").over(along)
    series = cap.unique_ticks(ticks).select(
        "*", (F.row_number().over(along) - 1).alias("pos"), F.lag("window_rps").over(along).alias("previous"),
        F.lead("window_rps").over(along).alias("load"),
        ((F.unix_micros(next_at) - F.unix_micros("tick_at")) / F.lit(1e6)).alias("seconds"))
    rows = (with_baseline(series, ["deployment"], "window_rps")
            .where("pos > 0").withColumnRenamed("window_rps", "demand").join(policy, "service"))
    rows = cap.with_desired(rows, forecast="previous").withColumn("naive", F.col("desired"))
    rows = cap.with_desired(rows, forecast="baseline").withColumn("by_baseline", F.col("desired"))
    strategies = {"naive": F.col("naive"), "baseline": F.col("by_baseline"), "static": F.col("max_replicas"),
                  "reactive": F.greatest("min_replicas", F.least("reactive", "max_replicas"))}
    wanted = rows.select("tick_id", "tick_at", "deployment", "cooldown_s", "capacity_rps", "load", "seconds",
                         *[want.alias(name) for name, want in strategies.items()])
    replay = cap.replay_cooldown(wanted, "deployment", "tick_at", carry=("capacity_rps", "load", "seconds"),
                                 strategies=tuple(strategies)).where("load is not null")
    # A tick stays one row until its strategies are summed up: only then does it become four.
    changed = replay.withColumns({f"{name}_changed": F.col(name) != F.lag(name).over(along) for name in strategies})
    judged = changed.select("deployment", "capacity_rps", "load", "seconds", F.inline(F.array(*[
        F.struct(F.lit(name).alias("strategy"), F.col(name).alias("replicas"), F.col(f"{name}_changed").alias("changed"))
        for name in strategies])))
    missing = F.col("load") - F.col("replicas") * F.col("capacity_rps")
    return judged.groupBy("deployment", "strategy").agg(
        F.count(F.lit(1)).alias("ticks"), (F.sum(F.col("replicas") * F.col("seconds")) / 3600).alias("replica_hours"),
        F.count_if(missing > 0).alias("short_ticks"), F.sum(F.greatest(missing, F.lit(0.0)) * F.col("seconds")).alias("unserved"),
        F.count_if("changed").alias("changes"))


def cluster_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load status, utilisation band and latency level of every tick with a replica count."""
    ticks, policy = _inputs(spark, tables_dir)
    return cap.cluster_health(ticks, policy).drop("service")


def replicas_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default ratio-based replica count from the load per replica, clamped to the limits."""
    ticks, policy = _inputs(spark, tables_dir)
    return cap.ratio_replicas(ticks, policy)


def daily_capacity_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and UTC day: ticks, overload ticks, mean utilisation, scale actions, peak replicas.

    Both inputs are projected to a common shape and unioned, so one aggregation
    (partial aggregation before a single shuffle) replaces a full outer join.
    """
    ticks, policy = _inputs(spark, tables_dir)
    health = cap.cluster_health(ticks, policy).select(
        "service",
        utc_date("tick_at").alias("date"),
        F.lit(1).alias("is_health"),
        (F.col("status") == cap.STATUS_OVERLOAD).cast("int").alias("is_overload"),
        F.col("utilisation"),
        F.lit(0).alias("is_up"),
        F.lit(0).alias("is_down"),
        F.lit(None).cast("int").alias("replicas"),
    )
    replay = scaling_decision_rows(spark, tables_dir).select(
        "service",
        utc_date("tick_at").alias("date"),
        F.lit(0).alias("is_health"),
        F.lit(0).alias("is_overload"),
        F.lit(None).cast("double").alias("utilisation"),
        (F.col("action") == "up").cast("int").alias("is_up"),
        (F.col("action") == "down").cast("int").alias("is_down"),
        F.col("replicas"),
    )
    return health.unionByName(replay).groupBy("service", "date").agg(
        F.sum("is_health").cast("bigint").alias("ticks"),
        F.sum("is_overload").cast("bigint").alias("overload_ticks"),
        F.avg("utilisation").alias("mean_utilisation"),
        F.sum("is_up").cast("bigint").alias("scale_ups"),
        F.sum("is_down").cast("bigint").alias("scale_downs"),
        F.max("replicas").alias("peak_replicas"),
    )


# --- The same results stated in plain SQL, checked against the jobs by the tests ---

DECISION_ROWS_SQL = """
WITH ticks AS (
  SELECT DISTINCT tick_id, deployment, service, tick_at AT TIME ZONE 'UTC' AS tick_at,
         window_rps, mean_latency_ms, replicas_running
  FROM controller_ticks
), ordered AS (
  SELECT *, lag(window_rps) OVER (PARTITION BY deployment ORDER BY tick_at, tick_id) AS forecast,
         row_number() OVER (PARTITION BY deployment ORDER BY tick_at, tick_id) AS pos
  FROM ticks
), base AS (
  SELECT o.tick_id, o.deployment, o.service, o.tick_at, o.window_rps AS demand, o.forecast,
         p.capacity_rps, p.scale_buffer, p.deviation_tolerance, p.min_replicas, p.max_replicas, p.cooldown_s
  FROM ordered o JOIN scaling_policy p ON o.service = p.service
  WHERE o.pos > 1
), rules AS (
  SELECT *,
    CASE WHEN forecast <= 0 THEN min_replicas
         ELSE CAST(ceil((forecast / capacity_rps) * (1 + scale_buffer)) AS INTEGER) END AS proactive,
    CASE WHEN demand <= 0 THEN min_replicas ELSE CAST(ceil(demand / capacity_rps) AS INTEGER) END AS reactive,
    CASE WHEN demand = 0 THEN NULL ELSE abs(demand - forecast) / demand END AS deviation
  FROM base
), decided AS (
  SELECT *, coalesce(deviation > deviation_tolerance, false) AS is_anomaly
  FROM rules
), decision_rows AS (
  SELECT *,
    CASE WHEN is_anomaly THEN 'REACTIVE (Fallback)' ELSE 'PROACTIVE' END AS mode,
    greatest(min_replicas, least(CASE WHEN is_anomaly THEN reactive ELSE proactive END, max_replicas)) AS desired
  FROM decided
)
"""

REPLICAS_PROACTIVE_SQL = DECISION_ROWS_SQL + "SELECT tick_id, deployment, tick_at, forecast, proactive FROM decision_rows"
REPLICAS_REACTIVE_SQL = DECISION_ROWS_SQL + "SELECT tick_id, deployment, tick_at, demand, reactive FROM decision_rows"
FORECAST_DEVIATION_SQL = DECISION_ROWS_SQL + "SELECT tick_id, demand, forecast, deviation, is_anomaly FROM decision_rows"
REPLICAS_DESIRED_SQL = DECISION_ROWS_SQL + "SELECT tick_id, deployment, tick_at, mode, desired FROM decision_rows"

SCALING_DECISIONS_SQL = DECISION_ROWS_SQL.replace("WITH ticks", "WITH RECURSIVE ticks", 1) + """, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY deployment ORDER BY tick_at, tick_id) AS step FROM decision_rows
), replay AS (
  SELECT deployment, step, tick_id, tick_at, desired,
    CASE WHEN desired > 1 THEN desired WHEN desired < 1 THEN desired ELSE 1 END AS replicas,
    CASE WHEN desired > 1 THEN 'up' WHEN desired < 1 THEN 'down' ELSE 'none' END AS action,
    CASE WHEN desired < 1 THEN tick_at ELSE NULL END AS last_down,
    cooldown_s
  FROM numbered WHERE step = 1
  UNION ALL
  SELECT n.deployment, n.step, n.tick_id, n.tick_at, n.desired,
    CASE WHEN n.desired > r.replicas THEN n.desired
         WHEN n.desired < r.replicas AND (r.last_down IS NULL
              OR epoch_us(n.tick_at) - epoch_us(r.last_down) >= CAST(n.cooldown_s AS BIGINT) * 1000000) THEN n.desired
         ELSE r.replicas END,
    CASE WHEN n.desired > r.replicas THEN 'up'
         WHEN n.desired < r.replicas AND (r.last_down IS NULL
              OR epoch_us(n.tick_at) - epoch_us(r.last_down) >= CAST(n.cooldown_s AS BIGINT) * 1000000) THEN 'down'
         WHEN n.desired < r.replicas THEN 'held'
         ELSE 'none' END,
    CASE WHEN n.desired < r.replicas AND (r.last_down IS NULL
              OR epoch_us(n.tick_at) - epoch_us(r.last_down) >= CAST(n.cooldown_s AS BIGINT) * 1000000) THEN n.tick_at
         ELSE r.last_down END,
    n.cooldown_s
  FROM replay r JOIN numbered n ON n.deployment = r.deployment AND n.step = r.step + 1
)
SELECT tick_id, deployment, tick_at, desired, CAST(replicas AS INTEGER) AS replicas, action FROM replay
"""

CLUSTER_HEALTH_SQL = """
WITH ticks AS (
  SELECT DISTINCT tick_id, deployment, service, tick_at AT TIME ZONE 'UTC' AS tick_at,
         window_rps, mean_latency_ms, replicas_running
  FROM controller_ticks WHERE replicas_running IS NOT NULL
), j AS (
  SELECT t.*, p.capacity_rps AS c, t.replicas_running AS r,
    CASE WHEN t.replicas_running * p.capacity_rps = 0 THEN 0.0
         ELSE 100 * t.window_rps / (t.replicas_running * p.capacity_rps) END AS utilisation,
    CAST(ceil(t.window_rps / p.capacity_rps) AS INTEGER) AS needed
  FROM ticks t JOIN scaling_policy p ON t.service = p.service
)
SELECT tick_id, deployment, tick_at, utilisation, needed,
  CASE WHEN needed > r THEN 'OVERLOAD (SCALING UP)'
       WHEN utilisation > 80 THEN 'HEAVY LOAD'
       WHEN utilisation < 30 AND r > 1 THEN 'UNDERUTILIZED (SCALING DOWN)'
       ELSE 'HEALTHY' END AS status,
  CASE WHEN utilisation > 100 THEN 'red' WHEN utilisation > 75 THEN 'amber' ELSE 'blue' END AS load_band,
  CASE WHEN mean_latency_ms IS NULL THEN NULL WHEN mean_latency_ms > 500 THEN 'critical'
       WHEN mean_latency_ms > 200 THEN 'warning' ELSE 'normal' END AS latency_level,
  r >= 10 AS at_max,
  needed <> r AS mismatch
FROM j
"""

REPLICAS_RATIO_SQL = """
WITH ticks AS (
  SELECT DISTINCT tick_id, deployment, service, tick_at AT TIME ZONE 'UTC' AS tick_at,
         window_rps, replicas_running
  FROM controller_ticks WHERE replicas_running IS NOT NULL AND replicas_running > 0
)
SELECT tick_id, deployment, tick_at, window_rps / replicas_running AS metric,
  greatest(p.min_replicas, least(CAST(ceil(window_rps / replicas_running / p.capacity_rps * replicas_running) AS INTEGER),
           p.max_replicas)) AS desired
FROM ticks t JOIN scaling_policy p ON t.service = p.service
"""


def scaling_states(spark: SparkSession, tables_dir: str, up_threshold: float = 80.0, down_threshold: float = 30.0,
                   up_cooldown_s: int = 30, slo_window_s: int = 60) -> DataFrame:
    """Scaling state per tick with separate up and down thresholds and cooldowns.

    Utilisation comes from the tick's rate and running replicas; PANIC fires when the
    service's p95 latency objective is breached in the minute of the tick (from the
    metric store) or when the previous tick's rate missed this tick's demand by more
    than the service's tolerance. Up needs utilisation above ``up_threshold`` and
    ``up_cooldown_s`` since the last scale-up; down needs utilisation below
    ``down_threshold`` with more than the minimum replicas running and the policy
    cooldown since the last scale-down. A deployment's first tick has no forecast to miss.
    """
    d = cap.with_desired(cap.decision_rows(*_inputs(spark, tables_dir), keep_first=True))
    breaches = slo_windows(spark, tables_dir, slo_window_s).where(F.col("p95_latency") > F.col("slo_p95_ms")).select(
        "service", F.col("window_start").alias("_minute"), F.lit(True).alias("slo_breach")
    )
    r = F.col("replicas_running")
    util = F.when(r.isNull() | (r * F.col("capacity_rps") == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * F.col("demand") / (r * F.col("capacity_rps"))
    )
    rows = d.withColumn("_minute", bucket_start("tick_at", slo_window_s)).join(
        breaches, ["service", "_minute"], "left"
    ).select(
        "tick_id", "deployment", "service", "tick_at", "cooldown_s", "min_replicas", r.alias("replicas_running"),
        util.alias("utilisation"),
        F.coalesce("slo_breach", F.lit(False)).alias("slo_breach"),
        F.coalesce("is_anomaly", F.lit(False)).alias("forecast_miss"),
    )
    flagged = rows.select(
        "*",
        (F.col("slo_breach") | F.col("forecast_miss")).alias("panic"),
        (F.col("utilisation") > up_threshold).alias("want_up"),
        ((F.col("utilisation") < down_threshold) & (F.col("replicas_running") > F.col("min_replicas"))).alias("want_down"),
    )
    states = cap.scaling_states(flagged, "deployment", up_cooldown_s)
    return flagged.join(states, "tick_id").select(
        "tick_id", "deployment", "service", "tick_at", "utilisation", "slo_breach", "forecast_miss", "state"
    )

DAILY_CAPACITY_REVIEW_SQL = (
    "WITH h AS (" + CLUSTER_HEALTH_SQL.replace("SELECT tick_id, deployment, tick_at, utilisation",
                                               "SELECT tick_id, deployment, service, tick_at, utilisation")
    + "), s AS (" + SCALING_DECISIONS_SQL + """),
dep AS (SELECT DISTINCT deployment, service FROM controller_ticks),
u AS (
  SELECT service, CAST(tick_at AS DATE) AS date, 1 AS is_h, CAST(status = 'OVERLOAD (SCALING UP)' AS INTEGER) AS ov,
         utilisation, 0 AS up, 0 AS down, CAST(NULL AS INTEGER) AS rep
  FROM h
  UNION ALL
  SELECT dep.service, CAST(s.tick_at AS DATE), 0, 0, NULL, CAST(action = 'up' AS INTEGER),
         CAST(action = 'down' AS INTEGER), replicas
  FROM s JOIN dep ON s.deployment = dep.deployment
)
SELECT service, date, CAST(sum(is_h) AS BIGINT) AS ticks, CAST(sum(ov) AS BIGINT) AS overload_ticks,
  avg(utilisation) AS mean_utilisation, CAST(sum(up) AS BIGINT) AS scale_ups, CAST(sum(down) AS BIGINT) AS scale_downs,
  max(rep) AS peak_replicas
FROM u GROUP BY service, date
""")


def deployment_tick_quality(spark: SparkSession, tables_dir: str, miss_factor: float = 1.5) -> DataFrame:
    """Data quality of the controller tick log per deployment.

    first_tick and last_tick; ticks, the unique tick ids; repeated_rows, extra copies
    of ticks; missed_ticks, for gaps longer than ``miss_factor`` decision periods the
    number of periods that fit in the gap minus one, summed; max_gap_s; and the
    percentage of ticks without a replica count and without a latency.
    """
    ticks, policy = _inputs(spark, tables_dir)
    raw = ticks.groupBy("deployment").agg(F.count(F.lit(1)).alias("_rows"))
    unique = cap.unique_ticks(ticks).join(policy.select("service", "decision_period_s"), "service")
    w = Window.partitionBy("deployment").orderBy("tick_at", "tick_id")
    gap = (F.unix_micros("tick_at") - F.unix_micros(F.lag("tick_at").over(w))) / F.lit(1e6)
    gaps = unique.withColumn("_gap", gap)
    period = F.col("decision_period_s").cast("double")
    missed = F.when(F.col("_gap") > F.lit(miss_factor) * period, F.round(F.col("_gap") / period) - 1)
    stats = gaps.groupBy("deployment", "service").agg(
        F.min("tick_at").alias("first_tick"),
        F.max("tick_at").alias("last_tick"),
        F.count(F.lit(1)).alias("ticks"),
        F.coalesce(F.sum(missed), F.lit(0.0)).cast("bigint").alias("missed_ticks"),
        F.max("_gap").alias("max_gap_s"),
        (F.lit(100.0) * F.count_if(F.col("replicas_running").isNull()) / F.count(F.lit(1))).alias("no_replicas_pct"),
        (F.lit(100.0) * F.count_if(F.col("mean_latency_ms").isNull()) / F.count(F.lit(1))).alias("no_latency_pct"),
    )
    return stats.join(raw, "deployment").select(
        "deployment", "service", "first_tick", "last_tick", "ticks",
        (F.col("_rows") - F.col("ticks")).alias("repeated_rows"),
        "missed_ticks", "max_gap_s", "no_replicas_pct", "no_latency_pct",
    )


DEPLOYMENT_TICK_QUALITY_SQL = """
WITH u AS (
  SELECT DISTINCT tick_id, deployment, service, tick_at AT TIME ZONE 'UTC' AS tick_at, mean_latency_ms, replicas_running
  FROM controller_ticks
), g AS (
  SELECT u.*, p.decision_period_s,
    (epoch_us(tick_at) - epoch_us(lag(tick_at) OVER (PARTITION BY deployment ORDER BY tick_at, tick_id))) / 1e6 AS gap
  FROM u JOIN scaling_policy p ON u.service = p.service
), s AS (
  SELECT deployment, service, min(tick_at) AS first_tick, max(tick_at) AS last_tick, count(*) AS ticks,
    CAST(coalesce(sum(CASE WHEN gap > 1.5 * decision_period_s THEN round(gap / decision_period_s) - 1 END), 0) AS BIGINT)
      AS missed_ticks,
    max(gap) AS max_gap_s,
    100.0 * count(*) FILTER (WHERE replicas_running IS NULL) / count(*) AS no_replicas_pct,
    100.0 * count(*) FILTER (WHERE mean_latency_ms IS NULL) / count(*) AS no_latency_pct
  FROM g GROUP BY deployment, service
), r AS (SELECT deployment, count(*) AS n FROM controller_ticks GROUP BY deployment)
SELECT s.deployment, s.service, s.first_tick, s.last_tick, s.ticks, r.n - s.ticks AS repeated_rows,
  s.missed_ticks, s.max_gap_s, s.no_replicas_pct, s.no_latency_pct
FROM s JOIN r ON s.deployment = r.deployment
"""
