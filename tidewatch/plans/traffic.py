"""Request-rate series of the access log: rates, gap filling, rollups, outage flags, regimes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bucket_start, live_endpoint, utc_date
from tidewatch.operators import capacity as cap
from tidewatch.operators import series
from tidewatch.plans.access import access_log
from tidewatch.session import ensure_utc
from tidewatch.sources.tables import read_table

DEFAULT_OUTAGE = 7001


def outage_by_id(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "outage_windows").where(F.col("outage_id") == outage_id)


def request_rate(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Requests per epoch-aligned bucket per site, dense from first to last non-empty bucket."""
    return series.request_rate(access_log(spark, tables_dir), width_s).select("site", "timestamp", "request_rate")


def gap_fill(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Each site's requests on a continuous axis; empty buckets are 0 and marked imputed."""
    s = series.request_rate(access_log(spark, tables_dir), width_s)
    return s.select("site", "timestamp", F.col("request_rate").alias("request_count"), "is_imputed")


def traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and minute: request count, byte sum and highest status, 0 for empty minutes."""
    return series.traffic_rollup(access_log(spark, tables_dir)).select("site", "timestamp", "request", "bytes", "status")


def outage_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollup with is_instorm = 1 where the minute start lies in a declared outage of the site."""
    rollup = series.traffic_rollup(access_log(spark, tables_dir)).select("site", "timestamp", "request")
    windows = read_table(spark, tables_dir, "outage_windows")
    return series.flag_in_windows(rollup, windows, "site", "timestamp", "is_instorm")


def regime_label(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE, recovery_min: int = 30) -> DataFrame:
    """Label each minute of the outage site's dense rollup by traffic regime."""
    outage = outage_by_id(spark, tables_dir, outage_id)
    log = access_log(spark, tables_dir).join(outage.select("site"), "site", "left_semi")
    rollup = series.traffic_rollup(log)
    labelled = series.regime_labels(rollup, outage, recovery_min)
    return labelled.select(
        "site", "timestamp", F.col("request").alias("rps"), F.col("bytes").alias("throughput"), "regime", "is_imputed"
    )


def regime_counts(spark: SparkSession, tables_dir: str, outage_id: int = DEFAULT_OUTAGE) -> DataFrame:
    """Minute buckets per regime and how many of them were empty (imputed)."""
    return regime_label(spark, tables_dir, outage_id).groupBy("regime").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("is_imputed").cast("bigint").alias("imputed")
    )


def calendar_columns(df: DataFrame, tz: str = "UTC", ts: str = "timestamp") -> DataFrame:
    """Hour and minute of the bucket start in ``tz`` and the whole hour's position on the daily circle."""
    local = F.from_utc_timestamp(F.col(ts), tz)
    hour = F.hour(local)
    angle = F.lit(2 * math.pi) * hour / F.lit(24.0)
    return df.withColumn("hour", hour.cast("int")).withColumn("minute", F.minute(local).cast("int")).withColumn(
        "hour_sin", F.sin(angle)
    ).withColumn("hour_cos", F.cos(angle))


def calendar_features(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Calendar terms of each bucket of the 1-minute request-rate series."""
    rate = series.request_rate(access_log(spark, tables_dir), 60)
    return calendar_columns(rate, tz).select("site", "timestamp", "hour", "minute", "hour_sin", "hour_cos")


def endpoint_replica_plan(spark: SparkSession, tables_dir: str, width_s: int = 900) -> DataFrame:
    """Replicas each endpoint of each site needed per 15 minutes, forecasting with the previous bucket.

    Demand is requests per second of the bucket; the previous bucket's demand is the
    forecast; the replica rules and limits are the site's scaling policy.
    """
    log = access_log(spark, tables_dir).withColumn("endpoint", live_endpoint("request"))
    s = series.request_rate(log, width_s, keys=("site", "endpoint"))
    demand = F.col("request_rate") / F.lit(float(width_s))
    w = Window.partitionBy("site", "endpoint").orderBy("timestamp")
    rows = s.withColumn("demand", demand).withColumn("forecast", F.lag("demand").over(w)).where(F.col("pos") > 0)
    policy = read_table(spark, tables_dir, "scaling_policy").withColumnRenamed("service", "site")
    planned = cap.with_desired(rows.join(policy, "site"))
    return planned.select("site", "endpoint", "timestamp", "demand", "forecast", "mode", "desired")


# --- The same results stated in plain SQL, checked against the jobs by the tests ---

def _dense_sql(width_s: int, aggs: str, fills: str, source: str = "access_log", key: str = "site",
               extra_where: str = "") -> str:
    """Dense per-key bucket series in DuckDB: generate each key's axis and left-join the aggregates."""
    w = width_s * 1_000_000
    return f"""
WITH agg AS (
  SELECT {key}, epoch_us(timestamp) // {w} AS idx, {aggs}
  FROM {source} {extra_where} GROUP BY ALL
), bounds AS (
  SELECT {key}, min(idx) AS lo, max(idx) AS hi FROM agg GROUP BY ALL
), grid AS (
  SELECT {key}, lo, unnest(generate_series(lo, hi)) AS idx FROM bounds
), dense AS (
  SELECT g.{key.replace(', ', ', g.')}, make_timestamp(g.idx * {w}) AS timestamp, g.idx - g.lo AS pos,
         a.idx IS NULL AS empty, {fills}
  FROM grid g LEFT JOIN agg a ON {' AND '.join(f'g.{k} = a.{k}' for k in key.split(', '))} AND g.idx = a.idx
)
"""


REQUEST_RATE_SQL = _dense_sql(60, "count(*) AS n", "coalesce(a.n, 0) AS request_rate") + \
    "SELECT site, timestamp, request_rate FROM dense"

GAP_FILL_SQL = _dense_sql(60, "count(*) AS n", "coalesce(a.n, 0) AS request_count") + \
    "SELECT site, timestamp, request_count, CAST(empty AS INTEGER) AS is_imputed FROM dense"

TRAFFIC_ROLLUP_SQL = _dense_sql(
    60, "count(*) AS n, sum(bytes) AS b, max(status) AS s",
    "coalesce(a.n, 0) AS request, CAST(coalesce(a.b, 0) AS BIGINT) AS bytes, coalesce(a.s, 0) AS status",
) + "SELECT site, timestamp, request, bytes, status FROM dense"

OUTAGE_FLAG_SQL = _dense_sql(60, "count(*) AS n", "coalesce(a.n, 0) AS request") + """
SELECT d.site, d.timestamp, d.request,
  CASE WHEN EXISTS (SELECT 1 FROM outage_windows o WHERE o.site = d.site AND o.ends_at IS NOT NULL
                    AND d.timestamp >= o.starts_at AT TIME ZONE 'UTC' AND d.timestamp <= o.ends_at AT TIME ZONE 'UTC')
       THEN 1 ELSE 0 END AS is_instorm
FROM dense d
"""

REGIME_LABEL_SQL = _dense_sql(
    60, "count(*) AS n, sum(bytes) AS b",
    "coalesce(a.n, 0) AS rps, CAST(coalesce(a.b, 0) AS BIGINT) AS throughput",
    extra_where="WHERE site IN (SELECT site FROM outage_windows WHERE outage_id = 7001)",
) + """, o AS (
  SELECT date_trunc('minute', starts_at AT TIME ZONE 'UTC') AS s, date_trunc('minute', ends_at AT TIME ZONE 'UTC') AS e
  FROM outage_windows WHERE outage_id = 7001
), labelled AS (
  SELECT d.site, d.timestamp, d.rps, d.throughput,
    CASE WHEN d.timestamp < o.s THEN 'Regime-Pre-Storm'
         WHEN o.e IS NOT NULL AND d.timestamp <= o.e THEN 'Outage_Storm'
         WHEN o.e IS NOT NULL AND d.timestamp <= o.e + INTERVAL 30 MINUTE THEN 'Recovery_Period'
         WHEN o.e IS NOT NULL THEN 'Regime-Post-Storm'
         ELSE 'Unknown' END AS regime,
    CAST(d.empty AS INTEGER) AS is_imputed
  FROM dense d, o
)
"""

REGIME_LABEL_SQL_FULL = REGIME_LABEL_SQL + "SELECT * FROM labelled"

REGIME_COUNTS_SQL = REGIME_LABEL_SQL + """
SELECT regime, count(*) AS buckets, CAST(sum(is_imputed) AS BIGINT) AS imputed FROM labelled GROUP BY regime
"""

CALENDAR_FEATURES_SQL = _dense_sql(60, "count(*) AS n", "coalesce(a.n, 0) AS request_rate") + """
SELECT site, timestamp, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(minute(timestamp) AS INTEGER) AS minute,
  sin(2 * pi() * hour(timestamp) / 24.0) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24.0) AS hour_cos
FROM dense
"""

ENDPOINT_REPLICA_PLAN_SQL = """
WITH src AS (
  SELECT site, timestamp,
    CASE WHEN len(string_split_regex(regexp_replace(request, '^\\s+|\\s+$', '', 'g'), '\\s+')) >= 2
         THEN string_split_regex(regexp_replace(request, '^\\s+|\\s+$', '', 'g'), '\\s+')[2]
         ELSE 'unknown_path' END AS endpoint
  FROM access_log
)""" + _dense_sql(900, "count(*) AS n", "coalesce(a.n, 0) AS request_rate", source="src",
                  key="site, endpoint").replace("WITH agg AS", ", agg AS", 1) + """
, r AS (
  SELECT site, endpoint, timestamp, pos, request_rate / 900.0 AS demand,
         lag(request_rate / 900.0) OVER (PARTITION BY site, endpoint ORDER BY timestamp) AS forecast
  FROM dense
), rules AS (
  SELECT r.*, p.*,
    CASE WHEN forecast <= 0 THEN p.min_replicas
         ELSE CAST(ceil((forecast / p.capacity_rps) * (1 + p.scale_buffer)) AS INTEGER) END AS proactive,
    CASE WHEN demand <= 0 THEN p.min_replicas ELSE CAST(ceil(demand / p.capacity_rps) AS INTEGER) END AS reactive,
    coalesce(CASE WHEN demand = 0 THEN NULL ELSE abs(demand - forecast) / demand END > p.deviation_tolerance,
             false) AS is_anomaly
  FROM r JOIN scaling_policy p ON r.site = p.service
  WHERE r.pos > 0
)
SELECT site, endpoint, timestamp, demand, forecast,
  CASE WHEN is_anomaly THEN 'REACTIVE (Fallback)' ELSE 'PROACTIVE' END AS mode,
  greatest(min_replicas, least(CASE WHEN is_anomaly THEN reactive ELSE proactive END, max_replicas)) AS desired
FROM rules
"""


def host_traffic_share(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """Per site and UTC day, the ``top_n`` client hosts by requests with their share of the day.

    Host names are compared case-insensitively (logs carry the same host in upper and
    lower case). Counts are partially aggregated before the shuffle and the rank
    filter becomes a per-task group limit, so a relay host sending a large share of
    all requests costs no more than any other.
    """
    log = access_log(spark, tables_dir)
    per_host = log.groupBy("site", utc_date("timestamp").alias("date"), F.lower("host").alias("host")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    day = Window.partitionBy("site", "date")
    ranked = per_host.withColumn(
        "rank", F.row_number().over(day.orderBy(F.col("requests").desc(), F.col("host"))).cast("int")
    ).withColumn("share", F.col("requests") / F.sum("requests").over(day))
    return ranked.where(F.col("rank") <= top_n).select("site", "date", "rank", "host", "requests", "share")


def status_mix_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC hour: requests and the percentage of 2xx/1xx, 3xx, 4xx and 5xx answers."""
    log = access_log(spark, tables_dir)
    s = F.col("status")
    agg = log.groupBy("site", bucket_start("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s < 300).alias("_ok"),
        F.count_if((s >= 300) & (s < 400)).alias("_redirect"),
        F.count_if((s >= 400) & (s < 500)).alias("_client"),
        F.count_if(s >= 500).alias("_server"),
    )
    def pct(c: str):
        return F.lit(100.0) * F.col(c) / F.col("requests")

    return agg.select(
        "site", "hour_start", "requests",
        pct("_ok").alias("ok_pct"), pct("_redirect").alias("redirect_pct"),
        pct("_client").alias("client_error_pct"), pct("_server").alias("server_error_pct"),
    )


HOST_TRAFFIC_SHARE_SQL = """
WITH h AS (
  SELECT site, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date, lower(host) AS host, count(*) AS requests
  FROM access_log GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY site, date ORDER BY requests DESC, host) AS INTEGER) AS rank,
         requests / sum(requests) OVER (PARTITION BY site, date) AS share
  FROM h
)
SELECT site, date, rank, host, requests, share FROM r WHERE rank <= 10
"""

STATUS_MIX_HOURLY_SQL = """
SELECT site, make_timestamp((epoch_us(timestamp) // 3600000000) * 3600000000) AS hour_start, count(*) AS requests,
  100.0 * count(*) FILTER (WHERE status < 300) / count(*) AS ok_pct,
  100.0 * count(*) FILTER (WHERE status >= 300 AND status < 400) / count(*) AS redirect_pct,
  100.0 * count(*) FILTER (WHERE status >= 400 AND status < 500) / count(*) AS client_error_pct,
  100.0 * count(*) FILTER (WHERE status >= 500) / count(*) AS server_error_pct
FROM access_log GROUP BY ALL
"""
