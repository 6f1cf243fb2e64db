"""A request point store that is kept up from day to day: raw points for a week, hourly totals for good."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import bucket_start, utc_date
from tidewatch.operators import monitor as mon
from tidewatch.plans.monitor import NORMALIZE_SQL, point_store, request_events
from tidewatch.session import run_dir, stored
from tidewatch.sources import events as ev
from tidewatch.sources.stored_tables import DatedTable, dates_of

KEEP_DAYS = 7
HOURS = ("service string, hour timestamp, points bigint, errors bigint, bytes bigint, mean_latency double, "
         "p95_latency double")


def hourly_totals(points: DataFrame) -> DataFrame:
    """Points, errors, bytes, mean and exact p95 latency per service and UTC hour."""
    return points.groupBy("service", bucket_start("time", 3600).alias("hour")).agg(
        F.count("*").alias("points"), F.count_if(mon.is_error_status(F.col("status"))).alias("errors"),
        F.sum("bytes").alias("bytes"), F.avg("latency").alias("mean_latency"), F.percentile("latency", 0.95).alias("p95_latency"))


def totals_table(spark: SparkSession, store_dir: str) -> DatedTable:
    return DatedTable(spark, f"{store_dir}/hours", HOURS, "hour")


def add_day(messages: DataFrame, day: str, store_dir: str, keep_days: int = KEEP_DAYS) -> None:
    """Add the messages received on one UTC date (``yyyy-mm-dd``) to the store in ``store_dir``.

    Points dated more than ``keep_days`` before ``day`` are rejected, and older raw points
    leave the store. The totals of the dates that the load touches are computed again from
    the raw points, so late and re-sent messages correct them. Committing the totals comes
    last and marks the day as done: a load that broke off can run again, and a day that is
    done changes nothing. Days are added in order.
    """
    spark = messages.sparkSession
    totals = totals_table(spark, store_dir)
    if totals.log.latest()[1].get("day", "") >= day:
        return
    oldest = (dt.date.fromisoformat(day) - dt.timedelta(days=keep_days)).isoformat()
    accepted = ev.normalize(ev.unique_messages(messages)).where(utc_date("time") >= F.lit(oldest).cast("date"))
    store = point_store(spark, f"{store_dir}/points")
    dates = store.merge(stored(accepted, "accepted-points"), drop_before=oldest)
    totals.replace(hourly_totals(store.points(dates)), dates, day=day)


def point_store_upkeep(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       keep_days: int = KEEP_DAYS) -> DataFrame:
    """Add every day's messages to a lasting store, one run a day, and return the hourly totals."""
    store_dir = store_dir or run_dir(spark, "point-upkeep")
    messages = request_events(spark, tables_dir)
    for day in dates_of(messages, "received_at"):
        start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
        received = F.col("received_at")
        add_day(messages.where((received >= F.lit(start)) & (received < F.lit(start + dt.timedelta(days=1)))), day,
                store_dir, keep_days)
    return totals_table(spark, store_dir).read()


POINT_STORE_UPKEEP_SQL = NORMALIZE_SQL + """, accepted AS (
  SELECT p.* FROM points p JOIN (SELECT DISTINCT entry_id, received_at AT TIME ZONE 'UTC' AS received_at FROM request_events) m
  USING (entry_id) WHERE CAST(p.time AS DATE) >= CAST(m.received_at AS DATE) - 7
), up AS (
  SELECT service, time, endpoint, method, status, host, arg_max(latency, entry_id) AS latency, arg_max(bytes, entry_id) AS bytes
  FROM accepted GROUP BY service, time, endpoint, method, status, host
)
SELECT service, date_trunc('hour', time) AS hour, count(*) AS points,
  count(*) FILTER (WHERE status LIKE '4%' OR status LIKE '5%') AS errors, CAST(sum(bytes) AS BIGINT) AS bytes,
  avg(latency) AS mean_latency, quantile_cont(latency, 0.95) AS p95_latency
FROM up GROUP BY ALL
"""
