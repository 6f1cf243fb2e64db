"""Jobs over the stored access table: scan, profile, value domain, splits, filters, tails."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import batch_method, live_endpoint, live_method
from tidewatch.session import ensure_utc
from tidewatch.sources.tables import read_checked, read_table

UTC = dt.timezone.utc


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "access_log")


def access_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored access row as is, after checking the stored schema against the declared one."""
    ensure_utc(spark)
    return read_checked(spark, tables_dir, "access_log").select("host", "timestamp", "request", "status", "bytes", "site")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and, per column, its type and non-null count, from one aggregation pass."""
    df = access_log(spark, tables_dir)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(df.schema.fields)],
    )
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn_{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]))
    return counts.select(entries.alias("_e"), "_rows").select("_e.*", F.col("_rows").alias("rows"))


def value_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statuses and batch-rule methods (a NULL method included) with their row counts."""
    df = access_log(spark, tables_dir)
    pairs = F.explode(F.array(
        F.struct(F.lit("status").alias("attribute"), F.col("status").cast("string").alias("value")),
        F.struct(F.lit("method").alias("attribute"), batch_method("request").alias("value")),
    ))
    return df.select(pairs.alias("_p")).select("_p.*").groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def request_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method and endpoint of each request under the batch rule and the live rule."""
    df = access_log(spark, tables_dir)
    return df.select(
        "site", "host", "timestamp", "request",
        batch_method("request").alias("method"),
        live_method("request").alias("live_method"),
        live_endpoint("request").alias("live_endpoint"),
    )


DEFAULT_RANGE = (dt.datetime(2024, 3, 10, tzinfo=UTC), dt.datetime(2024, 3, 17, tzinfo=UTC))


def time_range_filter(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | None = DEFAULT_RANGE[0],
    end: dt.datetime | None = DEFAULT_RANGE[1],
    include_start: bool = True,
    include_end: bool = False,
    as_of: dt.datetime | None = None,
    duration: dt.timedelta | None = None,
) -> DataFrame:
    """Rows in an absolute range (each end included or not) or in [as_of - duration, as_of).

    The bounds are literals, so the predicate reaches the Parquet scan as pushed filters.
    """
    df = access_log(spark, tables_dir)
    t = F.col("timestamp")
    if as_of is not None and duration is not None:
        return df.where((t >= F.lit(as_of - duration)) & (t < F.lit(as_of)))
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((t >= F.lit(start)) if include_start else (t > F.lit(start)))
    if end is not None:
        cond = cond & ((t <= F.lit(end)) if include_end else (t < F.lit(end)))
    return df.where(cond)


def series_tail(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The last n rows of each site in (timestamp, host, request, status, bytes) order, numbered ascending.

    The row-number filter lets Spark keep only the top n per site inside each map
    task before the shuffle, so a hot site moves n rows per task, not all its rows.
    """
    df = access_log(spark, tables_dir)
    order = [F.col(c).desc() for c in ("timestamp", "host", "request", "status", "bytes")]
    w = Window.partitionBy("site").orderBy(*order)
    last = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    cnt = F.count(F.lit(1)).over(Window.partitionBy("site"))
    return last.select(
        "site", (cnt - F.col("_r") + 1).cast("int").alias("pos"),
        "host", "timestamp", "request", "status", "bytes",
    )


def chronological_split_rows(log: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Label each row 'train' (timestamp before lo + fraction * (hi - lo) of its site) or 'test'."""
    bounds = log.groupBy("site").agg(
        F.min(F.unix_micros("timestamp")).alias("_lo"), F.max(F.unix_micros("timestamp")).alias("_hi")
    )
    cut = F.col("_lo") + F.lit(float(fraction)) * (F.col("_hi") - F.col("_lo"))
    return (
        log.join(bounds, "site")
        .withColumn("split", F.when(F.unix_micros("timestamp") < cut, F.lit("train")).otherwise(F.lit("test")))
        .drop("_lo", "_hi")
    )


def chronological_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Every access row with its split: the earlier 80% of each site's time span is 'train'."""
    return chronological_split_rows(access_log(spark, tables_dir), fraction).select(
        "split", "host", "timestamp", "request", "status", "bytes", "site"
    )


# --- The same results stated in plain SQL, checked against the jobs by the tests ---

ACCESS_LOG_SCAN_SQL = """
SELECT host, timestamp AT TIME ZONE 'UTC' AS timestamp, request, status, bytes, site FROM access_log
"""

TABLE_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS rows, count(host) AS h, count(timestamp) AS t, count(request) AS r,
         count(status) AS s, count(bytes) AS b, count(site) AS si FROM access_log
)
SELECT 'host' AS column_name, 'string' AS data_type, h AS non_null, rows FROM c
UNION ALL SELECT 'timestamp', 'timestamp', t, rows FROM c
UNION ALL SELECT 'request', 'string', r, rows FROM c
UNION ALL SELECT 'status', 'int', s, rows FROM c
UNION ALL SELECT 'bytes', 'bigint', b, rows FROM c
UNION ALL SELECT 'site', 'string', si, rows FROM c
"""

VALUE_DOMAIN_SQL = """
SELECT 'status' AS attribute, CAST(status AS VARCHAR) AS value, count(*) AS rows FROM access_log GROUP BY 2
UNION ALL
SELECT 'method', nullif(regexp_extract(request, '^[A-Z]+', 0), ''), count(*) FROM access_log GROUP BY 2
"""

REQUEST_SPLIT_SQL = """
WITH t AS (
  SELECT *, string_split_regex(regexp_replace(request, '^\\s+|\\s+$', '', 'g'), '\\s+') AS toks FROM access_log
)
SELECT site, host, timestamp AT TIME ZONE 'UTC' AS timestamp, request,
  nullif(regexp_extract(request, '^[A-Z]+', 0), '') AS method,
  CASE WHEN len(toks) >= 2 THEN toks[1] ELSE 'UNKNOWN' END AS live_method,
  CASE WHEN len(toks) >= 2 THEN toks[2] ELSE 'unknown_path' END AS live_endpoint
FROM t
"""

TIME_RANGE_FILTER_SQL = """
SELECT host, timestamp AT TIME ZONE 'UTC' AS timestamp, request, status, bytes, site FROM access_log
WHERE timestamp >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-03-17 00:00:00+00'
"""

SERIES_TAIL_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY timestamp DESC, host DESC, request DESC,
                                status DESC, bytes DESC) AS rn,
         count(*) OVER (PARTITION BY site) AS cnt
  FROM access_log
)
SELECT site, CAST(least(cnt, 500) - rn + 1 AS INTEGER) AS pos, host, timestamp AT TIME ZONE 'UTC' AS timestamp,
       request, status, bytes
FROM r WHERE rn <= 500
"""

CHRONOLOGICAL_SPLIT_SQL = """
WITH b AS (
  SELECT site, min(epoch_us(timestamp)) AS lo, max(epoch_us(timestamp)) AS hi FROM access_log GROUP BY site
)
SELECT CASE WHEN epoch_us(a.timestamp) < b.lo + 0.8 * (b.hi - b.lo) THEN 'train' ELSE 'test' END AS split,
       a.host, a.timestamp AT TIME ZONE 'UTC' AS timestamp, a.request, a.status, a.bytes, a.site
FROM access_log a JOIN b ON a.site = b.site
"""
