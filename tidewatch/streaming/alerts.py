"""Latency alerts from the live message stream, kept right when messages arrive late or again.

Every micro-batch adds its points to a store, computes the minutes that it touched anew from
all stored points, and rewrites the alert table, which has a row per run of breaching
minutes. All three are written under the batch's number, so a batch that runs again after
a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bucket_start, utc_date
from tidewatch.operators import monitor as mon
from tidewatch.plans.monitor import POINT_UPSERT_SQL
from tidewatch.session import path_exists, run_dir, stored
from tidewatch.sources import events as ev
from tidewatch.sources.tables import read_table
from tidewatch.streaming.live import message_stream

MINUTE_S = 60
ALERTS = ("service string, started_at timestamp, ended_at timestamp, points bigint, peak_p95 double, slo_p95_ms double")


def alerts_of(minutes: DataFrame, policy: DataFrame) -> DataFrame:
    """Runs of adjacent breaching minutes per service.

    ``minutes`` has one row per service and minute with points: service, window_start,
    points, p95_latency. An alert is open (no end) while its last minute is the service's
    latest one with points.
    """
    service = Window.partitionBy("service")
    goals = policy.where(F.col("slo_p95_ms").isNotNull()).select("service", "slo_p95_ms")
    width = F.expr(f"INTERVAL {MINUTE_S} SECONDS")
    breaching = (minutes.join(goals, "service").withColumn("_latest", F.max("window_start").over(service))
                 .where(F.col("p95_latency") > F.col("slo_p95_ms")))
    apart = F.col("window_start") > F.lag("window_start").over(service.orderBy("window_start")) + width
    runs = breaching.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_new").over(service.orderBy("window_start")))
    last = F.max("window_start")
    return runs.groupBy("service", "_run").agg(
        F.min("window_start").alias("started_at"), F.when(last < F.max("_latest"), last + width).alias("ended_at"),
        F.sum("points").alias("points"), F.max("p95_latency").alias("peak_p95"), F.max("slo_p95_ms").alias("slo_p95_ms"),
    ).drop("_run")


def points_to_judge(store: DataFrame, batch_id: int) -> DataFrame:
    """All stored points of the minutes that one batch touches.

    The minutes of an hour are the bits of one number. The table with a row per service and
    hour is stored, so Spark knows its size: a small one goes to the stored points, which
    then stay where they are.
    """
    hourly = store.withColumn("_hour", bucket_start("time", 3600))
    key = ["date", "service", "_hour"]
    touched = stored(hourly.where(F.col("batch_id") == batch_id).groupBy(*key).agg(
        F.bit_or(F.expr("shiftleft(1L, minute(time))")).alias("_minutes")), "touched-minutes")
    dates = touched.agg(F.min("date"), F.max("date")).first()
    return (hourly.where(F.col("date").between(*dates)).join(touched, key)
            .where(F.getbit("_minutes", F.minute("time")) == 1).drop("_hour", "_minutes"))


def update_alerts(points: DataFrame, batch_id: int, out: str, policy: DataFrame) -> None:
    """Store one batch of normalized points and correct the minutes and alerts that it changes.

    Stored points are partitioned by date, so only the dates from the batch's first to its last are read.
    """
    spark = points.sparkSession
    mine = f"{out}/points/batch_id={batch_id}"
    points.withColumn("date", utc_date("time")).write.mode("overwrite").partitionBy("date").parquet(mine)
    store = spark.read.schema(points.schema.add("batch_id", "long").add("date", "date")).parquet(f"{out}/points")
    mon.latency_windows(ev.upsert(points_to_judge(store, batch_id)), "service", MINUTE_S).write.mode("overwrite").parquet(
        f"{out}/minutes/batch_id={batch_id}")
    newest = spark.read.parquet(f"{out}/minutes").groupBy("service", "window_start").agg(
        *[F.max_by(c, "batch_id").alias(c) for c in ("points", "p95_latency")])
    alerts_of(newest, policy).write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
    spark.range(1).write.mode("overwrite").parquet(f"{out}/finished/batch_id={batch_id}")


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alert table as the latest finished batch left it; open alerts have no end."""
    if not path_exists(spark, f"{out}/finished"):
        return spark.createDataFrame([], ALERTS)
    table = spark.read.schema(f"{ALERTS}, batch_id bigint").parquet(f"{out}/alerts")
    latest = spark.read.parquet(f"{out}/finished").agg(F.max("batch_id")).scalar()
    return table.where(F.col("batch_id") == latest).drop("batch_id")


def stream_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for every run of minutes in which a service's p95 latency breaks its objective.

    Reads the message stream from its first entry, or from where an earlier run with the
    same ``out_dir`` stopped. No message is too late to correct an alert. All waiting messages
    are one batch: each batch judges its minutes anew from all their points, so with smaller
    ones the same minutes would be judged again and again.
    """
    out = out_dir or run_dir(spark, "stream-alerts")
    policy = read_table(spark, tables_dir, "scaling_policy")
    query = (ev.normalize(message_stream(spark, tables_dir, bytes_per_trigger=None)).writeStream
             .foreachBatch(lambda points, batch_id: update_alerts(points, batch_id, out, policy))
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_alerts(spark, out)


STREAM_ALERTS_SQL = f"""
WITH up AS ({POINT_UPSERT_SQL}), m AS (
  SELECT service, epoch_us(time) // 60000000 AS minute, count(*) AS points, quantile_cont(latency, 0.95) AS p95
  FROM up GROUP BY ALL
), l AS (
  SELECT m.*, slo_p95_ms, max(minute) OVER (PARTITION BY service) AS latest FROM m JOIN scaling_policy USING (service)
), b AS (
  SELECT *, minute - row_number() OVER (PARTITION BY service ORDER BY minute) AS run FROM l WHERE p95 > slo_p95_ms
)
SELECT service, make_timestamp(min(minute) * 60000000) AS started_at,
  CASE WHEN max(minute) < max(latest) THEN make_timestamp((max(minute) + 1) * 60000000) END AS ended_at,
  CAST(sum(points) AS BIGINT) AS points, max(p95) AS peak_p95, max(slo_p95_ms) AS slo_p95_ms
FROM b GROUP BY service, run
"""
