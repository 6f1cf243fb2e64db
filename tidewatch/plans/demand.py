"""Who causes a site's load, when it fell silent, and how much of it to expect next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import MICROS, bucket_index, bucket_start, seconds_between, utc_date
from tidewatch.plans.access import access_log
from tidewatch.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAY_S, HOUR_S, WEEK_HOURS = 86_400, 3_600, 168


def client_sessions(spark: SparkSession, tables_dir: str, pause_s: int = 1800) -> DataFrame:
    """Visits: each client host's requests on a site, split at pauses of more than ``pause_s`` seconds.

    Host names are compared without regard to the case of ASCII letters. Two requests in one
    time bucket of the pause's width never lie a whole pause apart, so requests are reduced
    to one row per client and bucket before any client's rows are put in order: a relay host
    with a third of all requests is no larger than any other client that is always there.
    """
    log = access_log(spark, tables_dir)
    client = F.translate("host", UPPER, LOWER).alias("client")
    first, last = F.min("timestamp"), F.max("timestamp")
    # These rows are shuffled again by client: a length, never above the pause, packs better than an end.
    parts = log.groupBy("site", client, bucket_index("timestamp", pause_s).alias("_bucket")).agg(
        first.alias("_from"), (F.unix_micros(last) - F.unix_micros(first)).alias("_length"), F.count(F.lit(1)).alias("_requests"),
        F.count_if(F.col("status") >= 400).alias("_errors"), F.sum(F.greatest("bytes", F.lit(0))).alias("_bytes")).drop("_bucket")
    order = Window.partitionBy("site", "client").orderBy("_from")
    since_last = F.unix_micros("_from") - F.unix_micros(F.lag("_from").over(order)) - F.lag("_length").over(order)
    starts = F.coalesce(since_last > pause_s * MICROS, F.lit(True))
    visits = parts.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(order))
    ended = F.max(F.timestamp_micros(F.unix_micros("_from") + F.col("_length")))
    return visits.groupBy("site", "client", "_visit").agg(
        F.min("_from").alias("started_at"), ended.alias("ended_at"), F.sum("_requests").alias("requests"),
        F.sum("_errors").alias("errors"), F.sum("_bytes").cast("bigint").alias("bytes")).drop("_visit")


def silences(log: DataFrame) -> DataFrame:
    """Time between consecutive distinct timestamps of each site: site, last_before, first_after.

    Days are ordered on their own; the first timestamp of a day continues from the last one
    of the site's previous day with requests, so no task orders a whole site.
    """
    times = log.select("site", "timestamp").distinct().withColumn("_day", bucket_index("timestamp", DAY_S))
    in_day = F.lag("timestamp").over(Window.partitionBy("site", "_day").orderBy("timestamp"))
    carry = log.groupBy("site", bucket_index("timestamp", DAY_S).alias("_day")).agg(F.max("timestamp").alias("_last")).select(
        "site", "_day", F.lag("_last").over(Window.partitionBy("site").orderBy("_day")).alias("_carry"))
    return (times.withColumn("_previous", in_day).join(carry, ["site", "_day"])
            .select("site", F.coalesce("_previous", "_carry").alias("last_before"), F.col("timestamp").alias("first_after"))
            .where(F.col("last_before").isNotNull()))


def outage_detection(spark: SparkSession, tables_dir: str, least_expected: float = 30.0) -> DataFrame:
    """Silences in which a site normally gets ``least_expected`` requests or more, and the outage declared for them.

    What is normal follows the site's daily profile: its requests in each UTC hour of day,
    divided by the number of days from its first to its last request. ``outage_id`` is the
    lowest id of the declared outages that meet the silence, null where none was declared;
    an outage without a recorded end counts as its start.
    """
    log = access_log(spark, tables_dir)
    hour = F.hour("timestamp")
    counts = [F.count_if(hour == h) for h in range(24)]
    profile = log.groupBy("site").agg(
        F.array(*counts).alias("_hours"), F.count(F.lit(1)).alias("_all"),
        (F.datediff(F.max(utc_date("timestamp")), F.min(utc_date("timestamp"))) + 1).alias("_days"))
    before = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.aggregate(
        F.slice("_hours", F.lit(1), h), F.lit(0).cast("bigint"), lambda a, n: a + n))

    def since_midnight(ts: str) -> Column:
        """Requests of all days between midnight and ``ts``, times the seconds of an hour."""
        at = F.hour(ts)
        inside = F.pmod(F.unix_micros(ts), F.lit(HOUR_S * 1_000_000)) / F.lit(1e6)
        return F.get("_before", at) * F.lit(HOUR_S) + F.get("_hours", at) * inside

    midnights = F.datediff(utc_date("first_after"), utc_date("last_before"))
    expected = (midnights * F.col("_all") * F.lit(HOUR_S) + since_midnight("first_after") - since_midnight("last_before")) / (
        F.lit(float(HOUR_S)) * F.col("_days"))
    found = silences(log).join(profile.withColumn("_before", before), "site").withColumn("expected", expected).where(
        F.col("expected") >= least_expected)
    declared = read_table(spark, tables_dir, "outage_windows").groupBy("site").agg(F.collect_list(F.struct(
        "outage_id", "starts_at", F.coalesce("ends_at", "starts_at").alias("ends_at"))).alias("_declared"))
    meeting = F.filter("_declared", lambda o: (o["starts_at"] <= F.col("first_after")) & (o["ends_at"] >= F.col("last_before")))
    return found.join(declared, "site", "left").select(
        "site", "last_before", "first_after", "expected", F.array_min(F.transform(meeting, lambda o: o["outage_id"])).alias("outage_id"))


def weekly_load_forecast(spark: SparkSession, tables_dir: str, origin: dt.datetime = dt.datetime(2024, 3, 22, tzinfo=dt.timezone.utc),
                         weeks: int = 4) -> DataFrame:
    """Hourly requests of each site for the week from ``origin``, with a 95% interval and the actual counts.

    An hour's forecast is the median of the same hour in the last ``weeks`` weeks, which an
    outage or burst in one week doesn't move. The interval comes from how far past hours lay
    from the mean of the same hour in the other weeks, measured on square roots, where busy
    and quiet hours vary alike. Hours before a site's first request don't count as history;
    an hour without history takes the site's mean. ``actual`` is null for hours that start
    after the last logged request of any site.
    """
    log = access_log(spark, tables_dir)
    hourly = log.groupBy("site", bucket_start("timestamp", HOUR_S).alias("timestamp")).agg(F.count(F.lit(1)).alias("requests"))
    start = F.lit(origin).cast("timestamp")
    first = hourly.where(F.col("timestamp") < start).groupBy("site").agg(F.min("timestamp").alias("_first"))

    def hour_at(hours: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(start) + hours * F.lit(HOUR_S * 1_000_000))

    slots = first.select("site", "_first", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    past = (slots.select("site", "_first", "slot", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_ago"))
            .select("site", "_first", "slot", hour_at(F.col("slot") - F.col("_ago") * WEEK_HOURS).alias("timestamp"))
            .where("timestamp >= _first").join(hourly, ["site", "timestamp"], "left")
            .select("site", "slot", F.coalesce("requests", F.lit(0)).alias("y")))
    same = Window.partitionBy("site", "slot")
    others = (F.sum("y").over(same) - F.col("y")) / F.nullif(F.count("y").over(same) - 1, F.lit(0))
    spread = past.withColumn("_off", F.sqrt("y") - F.sqrt(others)).groupBy("site").agg(
        F.avg("y").alias("_mean"), F.percentile("_off", 0.025).alias("_low"), F.percentile("_off", 0.975).alias("_high"))
    middle = past.groupBy("site", "slot").agg(F.percentile("y", 0.5).alias("_median"))
    root = F.sqrt("forecast")
    # Without a second week to compare, the square root of a random count varies by about one half.
    low, high = F.least(F.coalesce("_low", F.lit(-1.0)), F.lit(0.0)), F.greatest(F.coalesce("_high", F.lit(1.0)), F.lit(0.0))
    floor, roof = F.greatest(root + low, F.lit(0.0)), root + high
    ahead = (slots.join(spread, "site").join(middle, ["site", "slot"], "left")
             .withColumn("forecast", F.coalesce("_median", "_mean")).withColumn("timestamp", hour_at(F.col("slot"))))
    last = log.agg(F.max("timestamp")).scalar()
    actual = F.when(F.col("timestamp") <= last, F.coalesce("requests", F.lit(0)))
    return ahead.join(hourly, ["site", "timestamp"], "left").select(
        "site", "timestamp", "forecast", F.least(floor * floor, "forecast").alias("lower"),
        F.greatest(roof * roof, "forecast").alias("upper"), actual.cast("bigint").alias("actual"))


# --- The same results stated in plain SQL, checked against the jobs by the tests ---

CLIENT_SESSIONS_SQL = """
WITH r AS (
  SELECT site, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS client, timestamp, status, bytes
  FROM access_log
), s AS (
  SELECT *, coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY site, client ORDER BY timestamp))
                     > 1800000000, true) AS starts
  FROM r
), v AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY site, client ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS visit
  FROM s
)
SELECT site, client, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS requests,
  count(*) FILTER (WHERE status >= 400) AS errors, CAST(sum(greatest(bytes, 0)) AS BIGINT) AS bytes
FROM v GROUP BY site, client, visit
"""

OUTAGE_DETECTION_SQL = """
WITH t AS (
  SELECT DISTINCT site, epoch_us(timestamp) AS us FROM access_log
), p AS (
  SELECT site, lag(us) OVER (PARTITION BY site ORDER BY us) AS a, us AS b FROM t
), n AS (
  SELECT site, epoch_us(timestamp) // 3600000000 % 24 AS h, count(*) AS n FROM access_log GROUP BY ALL
), d AS (
  SELECT site, max(epoch_us(timestamp) // 86400000000) - min(epoch_us(timestamp) // 86400000000) + 1 AS days
  FROM access_log GROUP BY site
), hours AS (
  SELECT site, a, b, unnest(generate_series(a // 3600000000, b // 3600000000)) AS hour FROM p WHERE a IS NOT NULL
), e AS (
  SELECT hours.site, a, b, sum((least(b, (hour + 1) * 3600000000) - greatest(a, hour * 3600000000)) / 1e6
                               * coalesce(n.n, 0) / (3600.0 * d.days)) AS expected
  FROM hours JOIN d ON hours.site = d.site LEFT JOIN n ON n.site = hours.site AND n.h = hour % 24
  GROUP BY hours.site, a, b
)
SELECT site, make_timestamp(a) AS last_before, make_timestamp(b) AS first_after, expected,
  (SELECT min(outage_id) FROM outage_windows o WHERE o.site = e.site AND epoch_us(o.starts_at) <= b
   AND epoch_us(coalesce(o.ends_at, o.starts_at)) >= a) AS outage_id
FROM e WHERE expected >= 30
"""
