"""Exploratory burstiness analysis of one site around a declared outage.

All jobs start from the outage split of the site's requests and the inter-arrival
gaps between them; the later ones work on dense per-segment minute buckets.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import segments as seg
from tidewatch.plans.access import access_log
from tidewatch.plans.traffic import DEFAULT_OUTAGE, outage_by_id, regime_label
from tidewatch.session import stored


def outage_split(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """The outage site's rows before the outage start ('before') and after its end ('after')."""
    return seg.outage_split(access_log(spark, tables_dir), outage_by_id(spark, tables_dir, outage_id))


def inter_arrival(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Seconds since the previous request of the same segment, rows with a method only."""
    return seg.inter_arrival(outage_split(spark, tables_dir, outage_id))


def iat_band_share(spark: SparkSession, tables_dir: str, lo: float = 0.0, hi: float = 5.0,
                   outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Per segment, the percentage of gaps inside [lo, hi] seconds."""
    return seg.iat_band_share(inter_arrival(spark, tables_dir, outage_id), lo, hi)


def burst_profile(spark: SparkSession, tables_dir: str, width_s: int = 60, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Per segment and bucket: count, bytes, gap mean and deviation, and their CV."""
    return seg.burst_profile(inter_arrival(spark, tables_dir, outage_id), width_s).drop("pos")


def cv_multi_window(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Gap CV at 1, 3, 5 and 10 minute widths side by side on bucket starts."""
    return seg.cv_multi_window(inter_arrival(spark, tables_dir, outage_id))


def cv_summary(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Descriptive statistics of each CV column per segment."""
    return seg.cv_summary(cv_multi_window(spark, tables_dir, outage_id))


def segment_compare(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Mean CV before and after the outage per width, and their ratio."""
    return seg.segment_compare(cv_multi_window(spark, tables_dir, outage_id))


def error_rate(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Per segment and minute: requests, errors and error percentage."""
    return seg.error_rate(inter_arrival(spark, tables_dir, outage_id))


def lag_features(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Burst profile with its count, bytes and CV lagged by 1, 3, 5, 10, 15 and 60 minutes."""
    profile = seg.burst_profile(inter_arrival(spark, tables_dir, outage_id), 60)
    return seg.lag_features(profile)


def _profile_long(gaps: DataFrame) -> DataFrame:
    profile = seg.burst_profile(gaps, 60)
    pairs = F.explode(F.array(
        F.struct(F.lit("rps").alias("variable"), F.col("rps").cast("double").alias("value")),
        F.struct(F.lit("throughput").alias("variable"), F.col("throughput").cast("double").alias("value")),
        F.struct(F.lit("cv").alias("variable"), F.col("cv").alias("value")),
    ))
    return profile.select("segment", "timestamp", pairs.alias("_p")).select("segment", "timestamp", "_p.*")


def _densities(gaps: DataFrame) -> DataFrame:
    short = gaps.where(F.col("iat") < 60).select("segment", F.lit("iat").alias("variable"), F.col("iat").alias("value"))
    per_minute = _profile_long(gaps).where(F.col("variable") != "cv").select("segment", "variable", "value")
    return seg.kernel_density(short.unionByName(per_minute), ["segment", "variable"], "value")


def density_estimate(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Gaussian kernel density of gaps under 60 s, per-minute counts and per-minute bytes, per segment."""
    return _densities(inter_arrival(spark, tables_dir, outage_id))


def _autocorrelations(gaps: DataFrame) -> DataFrame:
    return seg.autocorrelation(_profile_long(gaps), ["segment", "variable"], "timestamp", "value")


def autocorrelation(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Autocorrelation of per-minute count, bytes and CV at lags 0 to 70, with the 95% band."""
    return _autocorrelations(inter_arrival(spark, tables_dir, outage_id))


def _figures(section: str, rows: DataFrame, columns: tuple[str, ...], name: Callable[[str], Column] = F.lit,
             timestamp: str | None = None, x: str | None = None) -> DataFrame:
    """Report rows of one section: one for each of ``columns`` in each of ``rows``, called ``name(column)``."""
    pairs = F.explode(F.array(*[F.struct(name(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns]))
    at = F.lit(None) if timestamp is None else F.col(timestamp)
    place = F.lit(None) if x is None else F.col(x)
    return rows.select(F.lit(section).alias("section"), "segment", at.cast("timestamp").alias("timestamp"),
                       place.cast("double").alias("x"), pairs.alias("_p")).select(
        "section", "segment", "_p.name", "timestamp", "x", "_p.value")


def traffic_eda_report(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """The whole exploratory analysis of the outage site as one long table of named figures.

    Columns: section, segment, name, timestamp (of figures per minute), x (the lag, or the
    place on a density's axis), value. Sections: regimes (minutes and imputed minutes per
    regime), gaps (band share), profile (the burst profile per minute), cv (summary per
    width), compare (before and after means and their ratio), density (of gaps, counts and
    bytes), acf (autocorrelation of counts, bytes and CV at every lag, with its band), errors
    (per minute, and the overall percentage without a timestamp).
    """
    regimes = regime_label(spark, tables_dir, outage_id).groupBy(F.col("regime").alias("segment")).agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("is_imputed").alias("imputed_minutes"))
    gaps = stored(inter_arrival(spark, tables_dir, outage_id), "report-gaps")
    multi, errors = seg.cv_multi_window(gaps), seg.error_rate(gaps)
    overall = errors.groupBy("segment").agg(
        (F.lit(100.0) * F.sum("total_errors") / F.sum("total_requests")).alias("error_pct"))
    parts = [
        _figures("regimes", regimes, ("minutes", "imputed_minutes")),
        _figures("gaps", seg.iat_band_share(gaps).withColumnRenamed("pct", "pct_gaps_0_5s"),
                 ("gaps", "in_band", "pct_gaps_0_5s")),
        _figures("profile", seg.burst_profile(gaps), ("rps", "throughput", "iat_mu", "iat_sigma", "cv"),
                 timestamp="timestamp"),
        _figures("cv", seg.cv_summary(multi), ("n", "mean", "std", "min", "p25", "p50", "p75", "max"),
                 lambda c: F.concat("column_name", F.lit(f"_{c}"))),
        _figures("compare", seg.segment_compare(multi).withColumn("segment", F.lit("all")),
                 ("mean_cv_before", "mean_cv_after", "ratio"),
                 lambda c: F.concat(F.lit(f"{c}_"), F.col("width_min").cast("string"), F.lit("min"))),
        _figures("density", _densities(gaps), ("density",), lambda c: F.col("variable"), x="x"),
        _figures("acf", _autocorrelations(gaps), ("acf", "band"), lambda c: F.concat("variable", F.lit(f"_{c}")), x="lag"),
        _figures("errors", errors, ("total_requests", "total_errors", "error_rate"), timestamp="timestamp"),
        _figures("errors", overall, ("error_pct",)),
    ]
    return functools.reduce(DataFrame.unionByName, parts)


# --- The same results stated in plain SQL, checked against the jobs by the tests ---

GAPS_SQL = """
WITH o AS (SELECT * FROM outage_windows WHERE outage_id = 7001),
split AS (
  SELECT CASE WHEN a.timestamp < o.starts_at THEN 'before'
              WHEN o.ends_at IS NOT NULL AND a.timestamp > o.ends_at THEN 'after' END AS segment,
         a.host, a.timestamp AT TIME ZONE 'UTC' AS timestamp, a.request, a.status, a.bytes, a.site
  FROM access_log a JOIN o ON a.site = o.site
), kept AS (SELECT * FROM split WHERE segment IS NOT NULL),
gaps_all AS (
  SELECT *, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY segment
             ORDER BY timestamp, host, request, status, bytes))) / 1e6 AS iat,
         nullif(regexp_extract(request, '^[A-Z]+', 0), '') AS method
  FROM kept
), gaps AS (
  SELECT segment, timestamp, host, request, status, bytes, method, iat FROM gaps_all
  WHERE iat IS NOT NULL AND method IS NOT NULL
)
"""

OUTAGE_SPLIT_SQL = GAPS_SQL + "SELECT segment, host, timestamp, request, status, bytes, site FROM kept"
INTER_ARRIVAL_SQL = GAPS_SQL + "SELECT * FROM gaps"

IAT_BAND_SHARE_SQL = GAPS_SQL + """
SELECT segment, count(*) AS gaps, count(*) FILTER (WHERE iat BETWEEN 0 AND 5) AS in_band,
       100.0 * count(*) FILTER (WHERE iat BETWEEN 0 AND 5) / count(*) AS pct
FROM gaps GROUP BY segment
"""


def _gaps_dense_sql(width_s: int, aggs: str, fills: str) -> str:
    w = width_s * 1_000_000
    return GAPS_SQL + f""", agg AS (
  SELECT segment, epoch_us(timestamp) // {w} AS idx, {aggs} FROM gaps GROUP BY ALL
), bounds AS (SELECT segment, min(idx) AS lo, max(idx) AS hi FROM agg GROUP BY ALL),
grid AS (SELECT segment, unnest(generate_series(lo, hi)) AS idx FROM bounds),
dense AS (
  SELECT g.segment, make_timestamp(g.idx * {w}) AS timestamp, {fills}
  FROM grid g LEFT JOIN agg a ON g.segment = a.segment AND g.idx = a.idx
)
"""


BURST_PROFILE_SQL = _gaps_dense_sql(
    60, "count(*) AS n, sum(bytes) AS b, avg(iat) AS mu, stddev_samp(iat) AS sd",
    "coalesce(a.n, 0) AS rps, CAST(coalesce(a.b, 0) AS BIGINT) AS throughput, a.mu AS iat_mu, a.sd AS iat_sigma",
) + "SELECT segment, timestamp, rps, throughput, iat_mu, iat_sigma, iat_sigma / (iat_mu + 1e-9) AS cv FROM dense"

ERROR_RATE_SQL = _gaps_dense_sql(
    60, "count(*) AS n, count(*) FILTER (WHERE status >= 400) AS e",
    "coalesce(a.n, 0) AS total_requests, coalesce(a.e, 0) AS total_errors",
) + """SELECT segment, timestamp, total_requests, total_errors,
  CASE WHEN total_requests = 0 THEN 0.0 ELSE 100.0 * total_errors / total_requests END AS error_rate FROM dense"""

CV_MULTI_WINDOW_SQL = GAPS_SQL + """, widths AS (SELECT unnest([1, 3, 5, 10]) AS m),
agg AS (
  SELECT segment, m, epoch_us(timestamp) // (m * 60000000) AS idx, avg(iat) AS mu, stddev_samp(iat) AS sd
  FROM gaps, widths GROUP BY ALL
), bounds AS (SELECT segment, m, min(idx) AS lo, max(idx) AS hi FROM agg GROUP BY ALL),
grid AS (SELECT segment, m, unnest(generate_series(lo, hi)) AS idx FROM bounds),
dense AS (
  SELECT g.segment, g.m, make_timestamp(g.idx * g.m * 60000000) AS timestamp, a.sd / (a.mu + 1e-9) AS cv
  FROM grid g LEFT JOIN agg a ON g.segment = a.segment AND g.m = a.m AND g.idx = a.idx
), multi AS (
  SELECT segment, timestamp,
    max(cv) FILTER (WHERE m = 1) AS cv_1min, max(cv) FILTER (WHERE m = 3) AS cv_3min,
    max(cv) FILTER (WHERE m = 5) AS cv_5min, max(cv) FILTER (WHERE m = 10) AS cv_10min
  FROM dense GROUP BY segment, timestamp
)
"""

CV_MULTI_WINDOW_SQL_FULL = CV_MULTI_WINDOW_SQL + "SELECT * FROM multi"

CV_SUMMARY_SQL = CV_MULTI_WINDOW_SQL + """, long AS (
  SELECT segment, 'cv_1min' AS column_name, cv_1min AS v FROM multi
  UNION ALL SELECT segment, 'cv_3min', cv_3min FROM multi
  UNION ALL SELECT segment, 'cv_5min', cv_5min FROM multi
  UNION ALL SELECT segment, 'cv_10min', cv_10min FROM multi
)
SELECT segment, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY segment, column_name
"""

SEGMENT_COMPARE_SQL = CV_MULTI_WINDOW_SQL + """, long AS (
  SELECT segment, 1 AS width_min, cv_1min AS v FROM multi
  UNION ALL SELECT segment, 3, cv_3min FROM multi
  UNION ALL SELECT segment, 5, cv_5min FROM multi
  UNION ALL SELECT segment, 10, cv_10min FROM multi
), m AS (
  SELECT width_min, avg(v) FILTER (WHERE segment = 'before') AS b, avg(v) FILTER (WHERE segment = 'after') AS a
  FROM long GROUP BY width_min
)
SELECT CAST(width_min AS INTEGER) AS width_min, b AS mean_cv_before, a AS mean_cv_after,
  CASE WHEN b IS NULL OR a IS NULL OR b = 0 THEN NULL ELSE a / b END AS ratio
FROM m
"""
