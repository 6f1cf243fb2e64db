"""Live monitoring jobs over request messages and the metric store export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import utc_date
from tidewatch.operators import monitor as mon
from tidewatch.session import ensure_utc, run_dir, stored
from tidewatch.sources import events as ev
from tidewatch.sources.stored_tables import PointStore
from tidewatch.sources.tables import read_table

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2024, 3, 29, tzinfo=UTC)


def request_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "request_events")


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the metric-store export, one row per (bucket, time, tags)."""
    ensure_utc(spark)
    return ev.pivot_fields(read_table(spark, tables_dir, "metric_fields"))


def event_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed metric points of the request messages, defaults filled, unreadable ones dropped."""
    return ev.normalize(ev.unique_messages(request_events(spark, tables_dir)))


POINT_SCHEMA = ("entry_id bigint, service string, time timestamp, endpoint string, method string, status string, "
                "host string, latency double, count bigint, bytes bigint")


def point_store(spark: SparkSession, path: str) -> PointStore:
    """The lasting store of request points under ``path``, new or as an earlier run left it."""
    return PointStore(spark, path, ev.IDENTITY, ev.POINT_FIELDS, POINT_SCHEMA)


def point_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge all normalized points into a point store keyed by identity and return its rows.

    A store that already exists is added to.
    """
    store = point_store(spark, store_dir or run_dir(spark, "points"))
    store.merge(stored(event_normalize(spark, tables_dir), "normalized-points"))
    return store.points()


def request_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status class and slow flag of every normalized request point."""
    p = event_normalize(spark, tables_dir)
    code = F.col("status").try_cast("int")
    cls = (
        F.when(code >= 500, F.lit("server_error"))
        .when(code >= 400, F.lit("client_error"))
        .when(code >= 300, F.lit("redirect"))
        .otherwise(F.lit("ok"))
    )
    return p.select("entry_id", "status", "latency", cls.alias("status_class"), (F.col("latency") > 500).alias("is_slow"))


def field_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored point with its latency, count and bytes fields."""
    return points(spark, tables_dir)


def log_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored points rendered as access-log style display records."""
    return mon.render(points(spark, tables_dir))


def live_window_metrics(spark: SparkSession, tables_dir: str, width_s: int = 1) -> DataFrame:
    """Requests/s, mean latency and KB/s per bucket in tumbling windows labelled by their end."""
    w = mon.window_aggregates(points(spark, tables_dir), "bucket", width_s)
    return w.where(F.col("_n_lat") > 0).select("bucket", "window_end", "rps", "latency", "throughput")


def live_error_rate(spark: SparkSession, tables_dir: str, width_s: int = 1) -> DataFrame:
    """Percentage of requests with a 4xx or 5xx status per bucket and non-empty window."""
    w = mon.window_aggregates(points(spark, tables_dir), "bucket", width_s)
    return w.where(F.col("_n_cnt") > 0).select("bucket", "window_end", "requests", "errors", "error_rate")


def metrics_history(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    duration: dt.timedelta = dt.timedelta(hours=1), width_s: int = 1, keep: int = 600) -> DataFrame:
    """Dashboard history per bucket over the trailing hour: the last ``keep`` windows, rounded."""
    p = points(spark, tables_dir).where(mon.in_trailing_range(F.col("time"), as_of, duration))
    w = mon.window_aggregates(p, "bucket", width_s)
    lat = F.when(F.col("_n_lat") > 0, F.col("latency")).otherwise(F.lit(0.0))
    rows = w.select(
        "bucket", "window_end",
        mon.round_half_up(F.when(F.col("_n_lat") > 0, F.col("rps")).otherwise(F.lit(0.0))).alias("rps"),
        mon.round_half_up(lat).alias("latency"),
        mon.round_half_up(F.when(F.col("_n_cnt") > 0, F.col("error_rate")).otherwise(F.lit(0.0))).alias("error_rate"),
        mon.round_half_up(F.when(F.col("_n_lat") > 0, F.col("throughput")).otherwise(F.lit(0.0))).alias("throughput"),
    )
    recent = Window.partitionBy("bucket").orderBy(F.col("window_end").desc())
    return rows.withColumn("_r", F.row_number().over(recent)).where(F.col("_r") <= keep).drop("_r").orderBy(
        "bucket", "window_end"
    )


def live_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  duration: dt.timedelta = dt.timedelta(seconds=30)) -> DataFrame:
    """Current request rate and mean latency per bucket over a trailing window.

    Only the range itself is pivoted; the names of all buckets come from one column.
    """
    ensure_utc(spark)
    fields = read_table(spark, tables_dir, "metric_fields").where(F.col("measurement") == "api_requests")
    recent = ev.pivot_fields(fields.where(mon.in_trailing_range(F.col("time"), as_of, duration)))
    return mon.snapshot(recent, fields.select("bucket").distinct(), "bucket", duration)


def latest_per_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      duration: dt.timedelta = dt.timedelta(hours=1), n: int = 150) -> DataFrame:
    """The n newest points of the last hour for every tag combination, ranked from the newest."""
    p = points(spark, tables_dir).where(mon.in_trailing_range(F.col("time"), as_of, duration))
    return mon.latest_points(p, n).select(
        "bucket", "endpoint", "method", "status", "host", "time", F.col("rank").cast("int").alias("rank"),
        "latency", "count", "bytes",
    )


def recent_log_sample(spark: SparkSession, tables_dir: str, limit: int = 50, seed: int = 7,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A seeded uniform sample of ``limit`` recent points as display records, newest first.

    Every pool row gets a seeded hash and the ``limit`` smallest are kept: a top-k
    that Spark runs per task before merging, so the pool is never gathered.
    """
    pool = mon.render(latest_per_series(spark, tables_dir, as_of))
    draw = F.xxhash64(F.lit(seed), "bucket", "time", "endpoint", "method", "status", "host")
    chosen = pool.withColumn("_draw", draw).orderBy("_draw", "bucket", "time", "host").limit(limit)
    pos = F.row_number().over(Window.orderBy(F.col("time").desc(), "bucket", "host", "endpoint", "method", "status"))
    return chosen.select(pos.cast("int").alias("pos"), *[c for c in pool.columns])


def policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scaling_policy")


def slo_windows(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Per service with an objective and per non-empty window: latency points, exact p95 and the objective."""
    pol = policy(spark, tables_dir).where(F.col("slo_p95_ms").isNotNull()).select(
        F.col("service").alias("bucket"), "slo_p95_ms"
    )
    p = points(spark, tables_dir).join(pol, "bucket", "left_semi")
    w = mon.latency_windows(p, "bucket", width_s)
    return w.join(pol, "bucket").withColumnRenamed("bucket", "service")


def slo_breach(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Windows whose exact p95 latency exceeds the service's objective."""
    w = slo_windows(spark, tables_dir, width_s)
    return w.where(F.col("p95_latency") > F.col("slo_p95_ms")).select(
        "service", "window_start", "points", "p95_latency", "slo_p95_ms"
    )


def capacity_estimate(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Per service with an objective: the smallest throughput among windows meeting it, and its p95 and p99.

    A service without points has no such window, and so a row with 0 and NULLs.
    """
    w = slo_windows(spark, tables_dir, width_s)
    services = policy(spark, tables_dir).where(F.col("slo_p95_ms").isNotNull()).select("service")
    rps = F.when(F.col("p95_latency") <= F.col("slo_p95_ms"), F.col("points") / F.lit(float(width_s)))
    return services.join(w, "service", "left").groupBy("service").agg(
        F.count(rps).alias("windows_ok"),
        F.min(rps).alias("capacity_rps"),
        F.percentile(rps, 0.95).alias("p95_rps"),
        F.percentile(rps, 0.99).alias("p99_rps"),
    )


def latency_percentiles_approx(spark: SparkSession, tables_dir: str, width_s: int = 60,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per service and minute, exact point counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    points / accuracy) and merges partial sketches across tasks.
    """
    p = points(spark, tables_dir).where(F.col("latency").isNotNull())
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    agg = p.groupBy(F.col("bucket").alias("service"), mon.bucket_start("time", width_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("points"), q.alias("_q")
    )
    return agg.select("service", "window_start", "points", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


# --- The same results stated in plain SQL, checked against the jobs by the tests ---

NORMALIZE_SQL = r"""
WITH msg AS (SELECT DISTINCT entry_id, service, received_at, payload FROM request_events),
j AS (
  SELECT entry_id, service, received_at AT TIME ZONE 'UTC' AS received_at, payload,
    json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_object,
    CAST(payload AS JSON) ->> 'latency' AS lat, CAST(payload AS JSON) ->> 'bytes' AS byt,
    CAST(payload AS JSON) ->> 'timestamp' AS ts, CAST(payload AS JSON) ->> 'request' AS req,
    CAST(payload AS JSON) ->> 'status' AS st, CAST(payload AS JSON) ->> 'host' AS host
  FROM msg WHERE json_valid(payload)
), typed AS (
  SELECT *,
    CASE WHEN lat IS NULL THEN 0.0
         WHEN regexp_matches(lat, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN TRY_CAST(trim(lat) AS DOUBLE) END AS latency,
    coalesce(CASE WHEN regexp_matches(byt, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(trunc(TRY_CAST(trim(byt) AS DOUBLE)) AS BIGINT) END, 0) AS bytes,
    CASE WHEN ts IS NULL OR ts = '' THEN received_at
         WHEN regexp_matches(ts, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN make_timestamp(CAST(round(TRY_CAST(trim(ts) AS DECIMAL(38, 12)) * 1000000) AS BIGINT)) END AS time,
    string_split_regex(regexp_replace(coalesce(req, ''), '^\s+|\s+$', '', 'g'), '\s+') AS toks
  FROM j WHERE is_object
), points AS (
  SELECT entry_id, service, time,
    CASE WHEN len(toks) >= 2 THEN toks[2] ELSE 'unknown_path' END AS endpoint,
    CASE WHEN len(toks) >= 2 THEN toks[1] ELSE 'UNKNOWN' END AS method,
    coalesce(st, '200') AS status, coalesce(host, 'unknown_host') AS host,
    latency, CAST(1 AS BIGINT) AS count, bytes
  FROM typed WHERE latency IS NOT NULL AND time IS NOT NULL
)
"""

EVENT_NORMALIZE_SQL = NORMALIZE_SQL + "SELECT * FROM points"

POINT_UPSERT_SQL = NORMALIZE_SQL + """
SELECT service, time, endpoint, method, status, host,
  arg_max(latency, entry_id) AS latency, arg_max(count, entry_id) AS count, arg_max(bytes, entry_id) AS bytes
FROM points GROUP BY service, time, endpoint, method, status, host
"""

REQUEST_CLASSIFY_SQL = NORMALIZE_SQL + """
SELECT entry_id, status, latency,
  CASE WHEN TRY_CAST(status AS INTEGER) >= 500 THEN 'server_error'
       WHEN TRY_CAST(status AS INTEGER) >= 400 THEN 'client_error'
       WHEN TRY_CAST(status AS INTEGER) >= 300 THEN 'redirect' ELSE 'ok' END AS status_class,
  latency > 500 AS is_slow
FROM points
"""

POINTS_SQL = """
WITH points AS (
  SELECT bucket, time AT TIME ZONE 'UTC' AS time, endpoint, method, status, host,
    max(value) FILTER (WHERE field = 'latency') AS latency,
    max(value) FILTER (WHERE field = 'count') AS count,
    max(value) FILTER (WHERE field = 'bytes') AS bytes
  FROM metric_fields WHERE measurement = 'api_requests'
  GROUP BY bucket, time, endpoint, method, status, host
)
"""

FIELD_PIVOT_SQL = POINTS_SQL + "SELECT * FROM points"

LOG_RENDER_SQL = POINTS_SQL + """
SELECT bucket, time, host, method, endpoint, status,
  '[' || strftime(time + INTERVAL 7 HOUR, '%d/%b/%Y:%H:%M:%S') || ' +0700]' AS time_text,
  '"' || method || ' ' || endpoint || ' HTTP/1.0"' AS request_line,
  coalesce(round(latency, 2), 0.0) AS latency, coalesce(CAST(trunc(bytes) AS BIGINT), 0) AS bytes
FROM points
"""

WINDOWS_SQL = POINTS_SQL + """, w AS (
  SELECT bucket, make_timestamp((epoch_us(time) // 1000000) * 1000000 + 1000000) AS window_end,
    count(latency) AS n_lat, avg(latency) AS lat, sum(bytes) AS byt,
    count(count) AS n_cnt, sum(count) AS requests,
    coalesce(sum(count) FILTER (WHERE status LIKE '4%' OR status LIKE '5%'), 0) AS errors
  FROM points GROUP BY ALL
)
"""

LIVE_WINDOW_METRICS_SQL = WINDOWS_SQL + """
SELECT bucket, window_end, n_lat / 1.0 AS rps, lat AS latency, coalesce(byt / 1.0 / 1024.0, 0.0) AS throughput
FROM w WHERE n_lat > 0
"""

LIVE_ERROR_RATE_SQL = WINDOWS_SQL + """
SELECT bucket, window_end, requests, CAST(errors AS DOUBLE) AS errors,
  CASE WHEN errors = 0 THEN 0.0 ELSE 100.0 * errors / requests END AS error_rate
FROM w WHERE n_cnt > 0
"""

METRICS_HISTORY_SQL = POINTS_SQL.replace(
    "FROM metric_fields WHERE measurement = 'api_requests'",
    "FROM metric_fields WHERE measurement = 'api_requests' AND time >= TIMESTAMPTZ '2024-03-28 23:00:00+00' "
    "AND time < TIMESTAMPTZ '2024-03-29 00:00:00+00'") + """, w AS (
  SELECT bucket, make_timestamp((epoch_us(time) // 1000000) * 1000000 + 1000000) AS window_end,
    count(latency) AS n_lat, avg(latency) AS lat, sum(bytes) AS byt,
    count(count) AS n_cnt, sum(count) AS requests,
    coalesce(sum(count) FILTER (WHERE status LIKE '4%' OR status LIKE '5%'), 0) AS errors
  FROM points GROUP BY ALL
), r AS (
  SELECT bucket, window_end,
    floor(CASE WHEN n_lat > 0 THEN n_lat / 1.0 ELSE 0.0 END * 100 + 0.5) / 100 AS rps,
    floor(CASE WHEN n_lat > 0 THEN lat ELSE 0.0 END * 100 + 0.5) / 100 AS latency,
    floor(CASE WHEN n_cnt > 0 AND errors > 0 THEN 100.0 * errors / requests ELSE 0.0 END * 100 + 0.5) / 100 AS error_rate,
    floor(CASE WHEN n_lat > 0 THEN coalesce(byt / 1.0 / 1024.0, 0.0) ELSE 0.0 END * 100 + 0.5) / 100 AS throughput,
    row_number() OVER (PARTITION BY bucket ORDER BY window_end DESC) AS rn
  FROM w
)
SELECT bucket, window_end, rps, latency, error_rate, throughput FROM r WHERE rn <= 600
"""

LIVE_SNAPSHOT_SQL = POINTS_SQL + """
SELECT bucket,
  floor(coalesce(sum(count) FILTER (WHERE time >= TIMESTAMP '2024-03-28 23:59:30' AND time < TIMESTAMP '2024-03-29 00:00:00') / 30.0, 0.0) * 100 + 0.5) / 100 AS rps,
  floor(coalesce(avg(latency) FILTER (WHERE time >= TIMESTAMP '2024-03-28 23:59:30' AND time < TIMESTAMP '2024-03-29 00:00:00'), 0.0) * 100 + 0.5) / 100 AS latency
FROM points GROUP BY bucket
"""

LATEST_PER_SERIES_SQL = POINTS_SQL + """, r AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, endpoint, method, status, host ORDER BY time DESC) AS rank
  FROM points WHERE time >= TIMESTAMP '2024-03-28 23:00:00' AND time < TIMESTAMP '2024-03-29 00:00:00'
)
SELECT bucket, endpoint, method, status, host, time, CAST(rank AS INTEGER) AS rank, latency, count, bytes
FROM r WHERE rank <= 150
"""

SLO_WINDOWS_SQL = POINTS_SQL + """, w AS (
  SELECT p.bucket AS service, make_timestamp((epoch_us(p.time) // 60000000) * 60000000) AS window_start,
    count(*) AS points, quantile_cont(p.latency, 0.95) AS p95_latency, any_value(s.slo_p95_ms) AS slo_p95_ms
  FROM points p JOIN scaling_policy s ON p.bucket = s.service
  WHERE p.latency IS NOT NULL AND s.slo_p95_ms IS NOT NULL
  GROUP BY ALL
)
"""

SLO_BREACH_SQL = SLO_WINDOWS_SQL + """
SELECT service, window_start, points, p95_latency, slo_p95_ms FROM w WHERE p95_latency > slo_p95_ms
"""

CAPACITY_ESTIMATE_SQL = SLO_WINDOWS_SQL + """
SELECT service, count(*) FILTER (WHERE p95_latency <= slo_p95_ms) AS windows_ok,
  min(points / 60.0) FILTER (WHERE p95_latency <= slo_p95_ms) AS capacity_rps,
  quantile_cont(points / 60.0, 0.95) FILTER (WHERE p95_latency <= slo_p95_ms) AS p95_rps,
  quantile_cont(points / 60.0, 0.99) FILTER (WHERE p95_latency <= slo_p95_ms) AS p99_rps
FROM w GROUP BY service
"""

STREAM_INGEST_SQL = POINT_UPSERT_SQL

STREAM_TUMBLING_METRICS_SQL = NORMALIZE_SQL + """, up AS (
  SELECT service, time, endpoint, method, status, host,
    arg_max(latency, entry_id) AS latency, arg_max(count, entry_id) AS count, arg_max(bytes, entry_id) AS bytes
  FROM points GROUP BY service, time, endpoint, method, status, host
), w AS (
  SELECT service, make_timestamp((epoch_us(time) // 1000000) * 1000000 + 1000000) AS window_end,
    count(latency) AS n, avg(latency) AS latency, sum(bytes) AS byt, sum(count) AS req,
    sum(count) FILTER (WHERE status LIKE '4%' OR status LIKE '5%') AS err
  FROM up GROUP BY ALL
)
SELECT service, window_end, n / 1.0 AS rps, latency,
  coalesce(100.0 * err / req, 0.0) AS error_rate, coalesce(byt / 1.0 / 1024.0, 0.0) AS throughput
FROM w
"""

STREAM_SLIDING_LOAD_SQL = NORMALIZE_SQL + """, up AS (
  SELECT service, time, endpoint, method, status, host, arg_max(latency, entry_id) AS latency
  FROM points GROUP BY service, time, endpoint, method, status, host
), copies AS (
  SELECT service, latency,
    make_timestamp((epoch_us(time) // 10000000) * 10000000 + k * 10000000) AS window_end
  FROM up, (SELECT unnest([1, 2, 3]) AS k)
)
SELECT service, window_end, count(*) AS requests, count(*) / 30.0 AS rps, avg(latency) AS latency
FROM copies GROUP BY service, window_end
"""


def endpoint_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, endpoint and UTC day: points, mean latency and exact p50 and p95.

    Finds the slow endpoints behind an objective breach. The percentile state holds
    one counter per distinct latency value of the group, so a busy endpoint does not
    grow it beyond the value domain.
    """
    p = points(spark, tables_dir).where(F.col("latency").isNotNull())
    return p.groupBy(F.col("bucket").alias("service"), "endpoint", utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("latency").alias("mean_latency"),
        F.percentile("latency", 0.5).alias("p50_latency"),
        F.percentile("latency", 0.95).alias("p95_latency"),
    )


ENDPOINT_LATENCY_PROFILE_SQL = POINTS_SQL + """
SELECT bucket AS service, endpoint, CAST(time AS DATE) AS date, count(*) AS points, avg(latency) AS mean_latency,
  quantile_cont(latency, 0.5) AS p50_latency, quantile_cont(latency, 0.95) AS p95_latency
FROM points WHERE latency IS NOT NULL GROUP BY ALL
"""
