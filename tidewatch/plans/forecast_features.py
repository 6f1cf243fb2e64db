"""Feature tables and simple detectors over each site's 1-minute request-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators import features as feat
from tidewatch.operators import series
from tidewatch.plans.access import access_log, chronological_split_rows
from tidewatch.session import shared_dir

KEYS = ["site"]


def rate_series(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Dense request-rate series per site, written once to the shared checkpoint folder.

    The feature jobs read it several times (values, blocks, lags); the checkpoint
    makes them read the small bucketed table instead of re-aggregating raw rows.
    """
    shared_dir(spark)
    return series.request_rate(access_log(spark, tables_dir), width_s).checkpoint(eager=True)


def split_rate_series(spark: SparkSession, tables_dir: str, width_s: int = 60, fraction: float = 0.8) -> DataFrame:
    """Request-rate series built separately on the train and the test part of each site (keys site, split)."""
    parts = chronological_split_rows(access_log(spark, tables_dir), fraction)
    return series.request_rate(parts, width_s, keys=("site", "split"))


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample deviation, max and min of the previous 3 and 5 buckets of each site's rate."""
    rate = rate_series(spark, tables_dir)
    staged = feat.with_rolling(feat.with_previous(rate, "request_rate", 5, KEYS, "_x"), "_x")
    order = [f"roll_{s}_{n}" for n in (3, 5) for s in ("mean", "std", "max", "min")]
    return staged.select("site", "timestamp", "request_rate", *order)


def burst_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences, acceleration, burst strength and range expansion from the previous buckets."""
    rate = rate_series(spark, tables_dir)
    staged = feat.with_rolling(feat.with_previous(rate, "request_rate", 5, KEYS, "_x"), "_x")
    return feat.with_dynamics(staged, "_x").select("site", "timestamp", *feat.DYNAMICS)


def ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow (0.02) and fast (0.15) exponential averages of each site's past counts."""
    rate = rate_series(spark, tables_dir)
    out = feat.ewma_past(rate, KEYS, "request_rate", {"ewma_slow": feat.SLOW_ALPHA, "ewma_fast": feat.FAST_ALPHA})
    return out.select("site", "timestamp", "request_rate", "ewma_slow", "ewma_fast")


def baseline_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential baseline of each site's counts and the residual above or below it."""
    out = feat.with_baseline(rate_series(spark, tables_dir), KEYS)
    return out.select("site", "timestamp", "request_rate", "ewma_slow", "ewma_fast", "baseline", "residual")


RESIDUAL_COLUMNS = ["site", "timestamp", "request_rate", "baseline", "residual", *feat.RESIDUAL_FEATURES]
DIRECT_COLUMNS = ["site", "timestamp", "request_rate", *feat.DIRECT_FEATURES]


def residual_features(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """The 18-feature residual training table per site."""
    return feat.residual_features(rate_series(spark, tables_dir, width_s), KEYS).select(*RESIDUAL_COLUMNS)


def direct_features(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """The 17-feature direct training table per site."""
    return feat.direct_features(rate_series(spark, tables_dir, width_s), KEYS).select(*DIRECT_COLUMNS)


def forecast_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous bucket's count as the forecast of each bucket, next to the actual count."""
    out = feat.naive_forecast(rate_series(spark, tables_dir), KEYS)
    return out.select("site", "timestamp", "actual", "forecast")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of the naive forecast per site."""
    scored = forecast_naive(spark, tables_dir).where(F.col("forecast").isNotNull())
    return feat.regression_metrics(scored, KEYS, "actual", "forecast")


def residual_spikes(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Buckets whose naive-forecast error exceeds k sample deviations of the site's errors."""
    rows = forecast_naive(spark, tables_dir).where(F.col("forecast").isNotNull())
    rows = rows.withColumn("residual", F.col("actual") - F.col("forecast"))
    rows = rows.withColumn("sigma", F.stddev_samp("residual").over(Window.partitionBy("site")))
    return rows.where(
        F.col("sigma").isNotNull() & (F.col("sigma") > 0) & (F.abs("residual") > F.lit(k) * F.col("sigma"))
    ).select("site", "timestamp", "actual", "forecast", "residual", "sigma")


def jump_spikes(spark: SparkSession, tables_dir: str, alpha: float = 3.0) -> DataFrame:
    """Buckets whose count rises by more than alpha times the site's median absolute change."""
    rate = rate_series(spark, tables_dir)
    delta = F.col("request_rate") - F.lag("request_rate").over(Window.partitionBy("site").orderBy("pos"))
    rows = rate.withColumn("delta", delta).where(F.col("delta").isNotNull())
    med = rows.groupBy("site").agg(F.percentile(F.abs("delta"), 0.5).alias("median_abs_delta"))
    return rows.join(med, "site").where(F.col("delta") > F.lit(alpha) * F.col("median_abs_delta")).select(
        "site", "timestamp", "request_rate", F.col("delta").cast("bigint").alias("delta"), "median_abs_delta"
    )


def interval_breach(spark: SparkSession, tables_dir: str, level: float = 0.95) -> DataFrame:
    """Test buckets outside the naive forecast plus the train-period error quantiles."""
    rate = split_rate_series(spark, tables_dir)
    rows = feat.naive_forecast(rate, ["site", "split"]).where(F.col("forecast").isNotNull())
    rows = rows.withColumn("_err", F.col("actual") - F.col("forecast"))
    q = rows.where(F.col("split") == "train").groupBy("site").agg(
        F.percentile("_err", (1 - level) / 2).alias("_qlo"), F.percentile("_err", (1 + level) / 2).alias("_qhi")
    )
    test = rows.where(F.col("split") == "test").join(q, "site")
    test = test.withColumn("lower", F.col("forecast") + F.col("_qlo")).withColumn("upper", F.col("forecast") + F.col("_qhi"))
    return test.where((F.col("actual") < F.col("lower")) | (F.col("actual") > F.col("upper"))).select(
        "site", "timestamp", "actual", "lower", "upper"
    )


# --- The same results stated in plain SQL, checked against the jobs by the tests ---

RATE_SQL = """
WITH agg AS (
  SELECT site, epoch_us(timestamp) // 60000000 AS idx, count(*) AS n FROM access_log GROUP BY ALL
), bounds AS (SELECT site, min(idx) AS lo, max(idx) AS hi FROM agg GROUP BY ALL),
grid AS (SELECT site, lo, unnest(generate_series(lo, hi)) AS idx FROM bounds),
rate AS (
  SELECT g.site, make_timestamp(g.idx * 60000000) AS timestamp, g.idx - g.lo AS pos,
         coalesce(a.n, 0) AS request_rate
  FROM grid g LEFT JOIN agg a ON g.site = a.site AND g.idx = a.idx
), prev AS (
  SELECT *,
    lag(request_rate, 1) OVER w AS x1, lag(request_rate, 2) OVER w AS x2, lag(request_rate, 3) OVER w AS x3,
    lag(request_rate, 4) OVER w AS x4, lag(request_rate, 5) OVER w AS x5
  FROM rate WINDOW w AS (PARTITION BY site ORDER BY pos)
)
"""

ROLLING_STATS_SQL = RATE_SQL + """
SELECT site, timestamp, request_rate,
  CASE WHEN x3 IS NOT NULL THEN (x1 + x2 + x3) / 3.0 END AS roll_mean_3,
  CASE WHEN x3 IS NOT NULL THEN stddev_samp(request_rate) OVER w3 END AS roll_std_3,
  CASE WHEN x3 IS NOT NULL THEN CAST(greatest(x1, x2, x3) AS DOUBLE) END AS roll_max_3,
  CASE WHEN x3 IS NOT NULL THEN CAST(least(x1, x2, x3) AS DOUBLE) END AS roll_min_3,
  CASE WHEN x5 IS NOT NULL THEN (x1 + x2 + x3 + x4 + x5) / 5.0 END AS roll_mean_5,
  CASE WHEN x5 IS NOT NULL THEN stddev_samp(request_rate) OVER w5 END AS roll_std_5,
  CASE WHEN x5 IS NOT NULL THEN CAST(greatest(x1, x2, x3, x4, x5) AS DOUBLE) END AS roll_max_5,
  CASE WHEN x5 IS NOT NULL THEN CAST(least(x1, x2, x3, x4, x5) AS DOUBLE) END AS roll_min_5
FROM prev
WINDOW w3 AS (PARTITION BY site ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w5 AS (PARTITION BY site ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

BURST_DYNAMICS_SQL = RATE_SQL + """
SELECT site, timestamp,
  CAST(x1 - x2 AS DOUBLE) AS diff_1, CAST(x1 - x3 AS DOUBLE) AS diff_2,
  CAST((x1 - x2) - (x1 - x3) AS DOUBLE) AS acceleration, CAST(abs(x1 - x2) AS DOUBLE) AS abs_diff_1,
  abs(x1 - x2) / (CASE WHEN x3 IS NOT NULL THEN stddev_samp(request_rate) OVER w3 END + 1e-5) AS burst_strength,
  CASE WHEN x5 IS NOT NULL THEN CAST(greatest(x1, x2, x3, x4, x5) - least(x1, x2, x3, x4, x5) AS DOUBLE) END
    AS range_expand
FROM prev
WINDOW w3 AS (PARTITION BY site ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

FORECAST_NAIVE_SQL = RATE_SQL + """
SELECT site, timestamp, CAST(request_rate AS DOUBLE) AS actual, CAST(x1 AS DOUBLE) * 1.0 AS forecast FROM prev
"""

REGRESSION_METRICS_SQL = RATE_SQL + """, s AS (
  SELECT site, CAST(request_rate AS DOUBLE) AS a, CAST(x1 AS DOUBLE) AS p FROM prev WHERE x1 IS NOT NULL
), m AS (
  SELECT site, count(*) AS n, avg((a - p) * (a - p)) AS mse, avg(abs(a - p)) AS mae,
    sum((a - p) * (a - p)) AS sse, var_pop(a) * count(*) AS sst,
    avg(CASE WHEN abs(a) > 1e-8 THEN abs(a - p) / abs(a) END) AS mape
  FROM s GROUP BY site
)
SELECT site, n, mse, mae, sqrt(mse) AS rmse,
  CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2, mape
FROM m
"""

RESIDUAL_SPIKES_SQL = RATE_SQL + """, s AS (
  SELECT site, timestamp, CAST(request_rate AS DOUBLE) AS actual, CAST(x1 AS DOUBLE) AS forecast,
         request_rate - x1 AS residual
  FROM prev WHERE x1 IS NOT NULL
), sd AS (SELECT *, stddev_samp(residual) OVER (PARTITION BY site) AS sigma FROM s)
SELECT site, timestamp, actual, forecast, CAST(residual AS DOUBLE) AS residual, sigma FROM sd
WHERE sigma IS NOT NULL AND sigma > 0 AND abs(residual) > 3 * sigma
"""

JUMP_SPIKES_SQL = RATE_SQL + """, d AS (
  SELECT site, timestamp, request_rate, request_rate - x1 AS delta FROM prev WHERE x1 IS NOT NULL
), m AS (SELECT site, quantile_cont(abs(delta), 0.5) AS med FROM d GROUP BY site)
SELECT d.site, d.timestamp, d.request_rate, d.delta, CAST(m.med AS DOUBLE) AS median_abs_delta
FROM d JOIN m ON d.site = m.site WHERE d.delta > 3 * m.med
"""

INTERVAL_BREACH_SQL = """
WITH b AS (
  SELECT site, min(epoch_us(timestamp)) AS lo, max(epoch_us(timestamp)) AS hi FROM access_log GROUP BY site
), parts AS (
  SELECT a.site, a.timestamp,
    CASE WHEN epoch_us(a.timestamp) < b.lo + 0.8 * (b.hi - b.lo) THEN 'train' ELSE 'test' END AS split
  FROM access_log a JOIN b ON a.site = b.site
), agg AS (
  SELECT site, split, epoch_us(timestamp) // 60000000 AS idx, count(*) AS n FROM parts GROUP BY ALL
), bounds AS (SELECT site, split, min(idx) AS lo, max(idx) AS hi FROM agg GROUP BY ALL),
grid AS (SELECT site, split, unnest(generate_series(lo, hi)) AS idx FROM bounds),
rate AS (
  SELECT g.site, g.split, make_timestamp(g.idx * 60000000) AS timestamp, g.idx,
         CAST(coalesce(a.n, 0) AS DOUBLE) AS actual
  FROM grid g LEFT JOIN agg a ON g.site = a.site AND g.split = a.split AND g.idx = a.idx
), f AS (
  SELECT *, lag(actual) OVER (PARTITION BY site, split ORDER BY idx) AS forecast FROM rate
), q AS (
  SELECT site, quantile_cont(actual - forecast, 0.025) AS qlo, quantile_cont(actual - forecast, 0.975) AS qhi
  FROM f WHERE split = 'train' AND forecast IS NOT NULL GROUP BY site
)
SELECT f.site, f.timestamp, f.actual, f.forecast + q.qlo AS lower, f.forecast + q.qhi AS upper
FROM f JOIN q ON f.site = q.site
WHERE f.split = 'test' AND f.forecast IS NOT NULL AND (f.actual < f.forecast + q.qlo OR f.actual > f.forecast + q.qhi)
"""

EWMA_SQL = RATE_SQL.replace("WITH agg AS", "WITH RECURSIVE agg AS", 1) + """, e AS (
  SELECT site, pos, timestamp, request_rate, CAST(NULL AS DOUBLE) AS slow, CAST(NULL AS DOUBLE) AS fast,
         CAST(request_rate AS DOUBLE) AS m_slow, CAST(request_rate AS DOUBLE) AS m_fast
  FROM rate WHERE pos = 0
  UNION ALL
  SELECT r.site, r.pos, r.timestamp, r.request_rate, e.m_slow, e.m_fast,
         0.98 * e.m_slow + 0.02 * r.request_rate, 0.85 * e.m_fast + 0.15 * r.request_rate
  FROM e JOIN rate r ON r.site = e.site AND r.pos = e.pos + 1
)
"""

EWMA_SQL_FULL = EWMA_SQL + "SELECT site, timestamp, request_rate, slow AS ewma_slow, fast AS ewma_fast FROM e"

BASELINE_RESIDUAL_SQL = EWMA_SQL + """
SELECT site, timestamp, request_rate, slow AS ewma_slow, fast AS ewma_fast, 0.7 * slow + 0.3 * fast AS baseline,
       request_rate - (0.7 * slow + 0.3 * fast) AS residual
FROM e
"""

RESIDUAL_FEATURES_SQL = EWMA_SQL + """, b AS (
  SELECT site, pos, timestamp, request_rate, slow, fast, 0.7 * slow + 0.3 * fast AS baseline,
         request_rate - (0.7 * slow + 0.3 * fast) AS residual
  FROM e
), l AS (
  SELECT *, lag(residual, 1) OVER w AS r1, lag(residual, 2) OVER w AS r2, lag(residual, 3) OVER w AS r3,
         lag(residual, 4) OVER w AS r4, lag(residual, 5) OVER w AS r5,
         stddev_samp(residual) OVER w3 AS sd3, stddev_samp(residual) OVER w5 AS sd5
  FROM b
  WINDOW w AS (PARTITION BY site ORDER BY pos),
         w3 AS (PARTITION BY site ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w5 AS (PARTITION BY site ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT site, timestamp, request_rate, baseline, residual, slow AS ewma_slow, fast AS ewma_fast,
  r1 AS lag_1, r2 AS lag_2, r3 AS lag_3, r5 AS lag_5,
  sd3 AS roll_std_3, greatest(r1, r2, r3) AS roll_max_3, least(r1, r2, r3) AS roll_min_3,
  sd5 AS roll_std_5, greatest(r1, r2, r3, r4, r5) AS roll_max_5, least(r1, r2, r3, r4, r5) AS roll_min_5,
  r1 - r2 AS diff_1, r1 - r3 AS diff_2, (r1 - r2) - (r1 - r3) AS acceleration, abs(r1 - r2) AS abs_diff_1,
  abs(r1 - r2) / (sd3 + 1e-5) AS burst_strength,
  greatest(r1, r2, r3, r4, r5) - least(r1, r2, r3, r4, r5) AS range_expand
FROM l WHERE pos >= 6
"""

DIRECT_FEATURES_SQL = RATE_SQL + """, l AS (
  SELECT *, lag(request_rate, 10) OVER w AS x10,
         avg(request_rate) OVER w3 AS m3, stddev_samp(request_rate) OVER w3 AS sd3,
         avg(request_rate) OVER w5 AS m5, stddev_samp(request_rate) OVER w5 AS sd5
  FROM prev
  WINDOW w AS (PARTITION BY site ORDER BY pos),
         w3 AS (PARTITION BY site ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w5 AS (PARTITION BY site ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT site, timestamp, request_rate,
  CAST(x1 AS DOUBLE) AS lag_1, CAST(x2 AS DOUBLE) AS lag_2, CAST(x3 AS DOUBLE) AS lag_3,
  CAST(x5 AS DOUBLE) AS lag_5, CAST(x10 AS DOUBLE) AS lag_10,
  m3 AS roll_mean_3, sd3 AS roll_std_3, CAST(greatest(x1, x2, x3) AS DOUBLE) AS roll_max_3,
  m5 AS roll_mean_5, sd5 AS roll_std_5, CAST(greatest(x1, x2, x3, x4, x5) AS DOUBLE) AS roll_max_5,
  CAST(x1 - x2 AS DOUBLE) AS diff_1, CAST(abs(x1 - x2) AS DOUBLE) AS abs_diff_1,
  CAST(hour(timestamp) AS INTEGER) AS hour, CAST(minute(timestamp) AS INTEGER) AS minute,
  sin(2 * pi() * hour(timestamp) / 24.0) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24.0) AS hour_cos
FROM l WHERE pos >= 10
"""
