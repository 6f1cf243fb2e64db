"""Time-bucketed series: dense (gap-filled) rollups, outage flags and regimes.

The central operator is :func:`dense_series`. Raw rows are reduced to one row per
(key, bucket) by a partial-then-final aggregation, so only small partial aggregates
cross the network no matter how skewed the keys are. Each non-empty bucket then looks up
the next one of its key and expands the gap between them in place, so the dense axis needs
no bounds and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import MICROS

def dense_series(
    df: DataFrame,
    keys: list[str],
    ts: str,
    width_s: int | None,
    aggs: dict[str, Column],
    fill: dict[str, object],
    width_col: str | None = None,
    time_name: str = "timestamp",
) -> DataFrame:
    """Aggregate ``df`` per key and epoch-aligned bucket, with every empty bucket present.

    Returns ``keys``, ``time_name`` (bucket start), ``idx`` (bucket number since the
    epoch), ``pos`` (0-based position on the key's axis), the aggregates, and
    ``is_imputed`` (1 for buckets that had no rows). Empty buckets take the values
    in ``fill``; aggregates missing from ``fill`` stay NULL there.

    The bucket width is either ``width_s`` for all rows or, with ``width_col``, a
    per-row width in seconds that must also be one of ``keys`` (this lets several
    widths be computed in one pass).
    """
    if width_col is None:
        wcol = F.lit(int(width_s))
    else:
        wcol = F.col(width_col).cast("bigint")
    wus = wcol * F.lit(MICROS)
    us = F.unix_micros(F.col(ts))
    idx = ((us - F.pmod(us, wus)) / wus).cast("bigint")

    agg = df.withColumn("idx", idx).groupBy(*keys, "idx").agg(*[c.alias(n) for n, c in aggs.items()])
    along = Window.partitionBy(*keys).orderBy("idx")
    gaps = agg.withColumn("_next", F.coalesce(F.lead("idx").over(along), F.col("idx") + 1)).withColumn(
        "_lo", F.min("idx").over(along))
    out = gaps.select("*", F.explode(F.sequence(F.col("idx"), F.col("_next") - 1)).alias("_at"))
    imputed = F.col("_at") > F.col("idx")
    filled = [F.when(imputed, F.lit(fill.get(n))).otherwise(F.coalesce(F.col(n), F.lit(fill[n])) if n in fill else F.col(n))
              .alias(n) for n in aggs]
    return out.select(
        *keys,
        F.timestamp_micros(F.col("_at") * wus).alias(time_name),
        F.col("_at").alias("idx"),
        (F.col("_at") - F.col("_lo")).alias("pos"),
        *filled,
        F.when(imputed, 1).otherwise(0).alias("is_imputed"),
    )


def request_rate(log: DataFrame, width_s: int = 60, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """Requests per bucket per key, 0 for empty buckets (a count per bucket, not per second)."""
    return dense_series(
        log, list(keys), "timestamp", width_s,
        {"request_rate": F.count(F.lit(1))}, {"request_rate": 0},
    )


def traffic_rollup(log: DataFrame, width_s: int = 60, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """Per bucket: request count, byte sum as stored and highest status, all 0 when empty."""
    return dense_series(
        log, list(keys), "timestamp", width_s,
        {
            "request": F.count(F.lit(1)),
            "bytes": F.sum("bytes").cast("bigint"),
            "status": F.max("status").cast("int"),
        },
        {"request": 0, "bytes": 0, "status": 0},
    )


def flag_in_windows(series: DataFrame, windows: DataFrame, key: str, ts: str, flag: str) -> DataFrame:
    """Add ``flag`` = 1 where ``ts`` lies in a closed [starts_at, ends_at] window of the same key.

    Windows with a NULL end flag nothing; overlapping windows flag once. The windows of a
    key are gathered in one row, so one left join flags the series.
    """
    spans = windows.where(F.col("ends_at").isNotNull()).groupBy(F.col("site").alias(key)).agg(
        F.collect_list(F.struct("starts_at", "ends_at")).alias("_spans"))
    inside = F.exists("_spans", lambda w: F.col(ts).between(w["starts_at"], w["ends_at"]))
    return series.join(spans, key, "left").withColumn(flag, F.when(inside, 1).otherwise(0)).drop("_spans")


REGIME_PRE = "Regime-Pre-Storm"
REGIME_OUTAGE = "Outage_Storm"
REGIME_RECOVERY = "Recovery_Period"
REGIME_POST = "Regime-Post-Storm"
REGIME_UNKNOWN = "Unknown"


def regime_labels(rollup: DataFrame, outage: DataFrame, recovery_min: int = 30) -> DataFrame:
    """Label each minute as before, during, recovering from or after one outage.

    ``outage`` holds the chosen window (one row). Its bounds are truncated to the
    whole minute; the recovery period is the ``recovery_min`` minutes after the end.
    """
    o = outage.select(
        F.col("site"),
        F.date_trunc("minute", F.col("starts_at")).alias("_s"),
        F.date_trunc("minute", F.col("ends_at")).alias("_e"),
    )
    t = F.col("timestamp")
    recovery_end = F.col("_e") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(recovery_min))
    regime = (
        F.when(t < F.col("_s"), F.lit(REGIME_PRE))
        .when(F.col("_e").isNotNull() & (t <= F.col("_e")), F.lit(REGIME_OUTAGE))
        .when(F.col("_e").isNotNull() & (t <= recovery_end), F.lit(REGIME_RECOVERY))
        .when(F.col("_e").isNotNull(), F.lit(REGIME_POST))
        .otherwise(F.lit(REGIME_UNKNOWN))
    )
    return rollup.join(o, "site").withColumn("regime", regime).drop("_s", "_e")
