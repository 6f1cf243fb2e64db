"""Live metrics over stored request points: windows, snapshots, latest points, display records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import MICROS, bucket_start, round_half_up


def window_end(ts: str, width_s: int) -> Column:
    """End of the epoch-aligned window [end - W, end) holding ``ts``; windows are labelled by end."""
    return F.timestamp_micros(F.unix_micros(bucket_start(ts, width_s)) + F.lit(int(width_s) * MICROS))


def is_error_status(status: Column) -> Column:
    return status.startswith("4") | status.startswith("5")


def window_aggregates(points: DataFrame, key: str, width_s: int) -> DataFrame:
    """Per key and window: every figure of the live dashboard in one aggregation.

    rps = latency values / W, latency = their mean, throughput = bytes / W / 1024,
    requests and errors = sums of count (errors: status starting with 4 or 5).
    """
    w = float(width_s)
    agg = points.groupBy(F.col(key), window_end("time", width_s).alias("window_end")).agg(
        F.count("latency").alias("_n_lat"),
        F.avg("latency").alias("_lat"),
        F.sum("bytes").alias("_bytes"),
        F.count("count").alias("_n_cnt"),
        F.sum("count").alias("requests"),
        F.sum(F.when(is_error_status(F.col("status")), F.col("count"))).alias("_err"),
    )
    return agg.select(
        key, "window_end", "_n_lat", "_n_cnt",
        (F.col("_n_lat") / F.lit(w)).alias("rps"),
        F.col("_lat").alias("latency"),
        F.coalesce(F.col("_bytes") / F.lit(w) / F.lit(1024.0), F.lit(0.0)).alias("throughput"),
        F.col("requests").cast("double").alias("requests"),
        F.coalesce(F.col("_err"), F.lit(0.0)).cast("double").alias("errors"),
    ).withColumn(
        "error_rate",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("errors"), F.col("requests")), F.lit(0.0)),
    )


def in_trailing_range(ts: Column, as_of: dt.datetime, duration: dt.timedelta) -> Column:
    """as_of - duration <= ts < as_of, with literal bounds that reach the Parquet scan."""
    return (ts >= F.lit(as_of - duration)) & (ts < F.lit(as_of))


def snapshot(recent: DataFrame, keys: DataFrame, key: str, duration: dt.timedelta) -> DataFrame:
    """For each of ``keys``: request rate and mean latency of its ``recent`` points, 0 when there are none."""
    agg = recent.groupBy(key).agg(F.sum("count").alias("_n"), F.avg("latency").alias("_lat"))
    return keys.join(agg, key, "left").select(
        key,
        round_half_up(F.coalesce(F.col("_n") / F.lit(duration.total_seconds()), F.lit(0.0))).alias("rps"),
        round_half_up(F.coalesce(F.col("_lat"), F.lit(0.0))).alias("latency"),
    )


SERIES = ["bucket", "endpoint", "method", "status", "host"]


def latest_points(points: DataFrame, n: int) -> DataFrame:
    """The n newest points of every series; the filter on the rank lets Spark drop
    all but n rows per series inside each task before the shuffle."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("time").desc())
    return points.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


DISPLAY_OFFSET_HOURS = 7


def render(points: DataFrame) -> DataFrame:
    """Access-log style display records: local time at +07:00, quoted request line, rounded latency."""
    local = F.timestamp_micros(F.unix_micros("time") + F.lit(DISPLAY_OFFSET_HOURS * 3600 * MICROS))
    time_text = F.concat(F.lit("["), F.date_format(local, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" +0700]"))
    request_line = F.concat(F.lit('"'), F.col("method"), F.lit(" "), F.col("endpoint"), F.lit(' HTTP/1.0"'))
    return points.select(
        "bucket", "time", "host", "method", "endpoint", "status",
        time_text.alias("time_text"),
        request_line.alias("request_line"),
        F.coalesce(F.round("latency", 2), F.lit(0.0)).alias("latency"),
        F.coalesce(F.col("bytes").cast("bigint"), F.lit(0).cast("bigint")).alias("bytes"),
    )


def latency_windows(points: DataFrame, key: str, width_s: int) -> DataFrame:
    """Per key and epoch-aligned window with latency values: count and exact interpolated p95."""
    p = points.where(F.col("latency").isNotNull())
    return p.groupBy(F.col(key), bucket_start("time", width_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile("latency", 0.95).alias("p95_latency"),
    )
