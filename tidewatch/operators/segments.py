"""Burstiness analysis of one site's traffic around an outage.

Rows of the site are split into a 'before' and an 'after' segment. Inter-arrival
gaps are taken over raw requests; everything after that works on time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import batch_method, bucket_index, seconds_between
from tidewatch.operators.series import dense_series

SEGMENT_BEFORE = "before"
SEGMENT_AFTER = "after"

# Width of the time slices that gaps are computed in, see inter_arrival.
GAP_SLICE_S = 900

ROW_ORDER = ("timestamp", "host", "request", "status", "bytes")


def outage_split(log: DataFrame, outage: DataFrame) -> DataFrame:
    """Rows of the outage's site strictly before its start ('before') or after its end ('after').

    ``outage`` is the chosen window (one row). Rows inside the closed
    window, and rows of other sites, are dropped; a NULL end gives no 'after' rows.
    """
    o = outage.select(F.col("site"), F.col("starts_at").alias("_s"), F.col("ends_at").alias("_e"))
    t = F.col("timestamp")
    seg = F.when(t < F.col("_s"), F.lit(SEGMENT_BEFORE)).when(
        F.col("_e").isNotNull() & (t > F.col("_e")), F.lit(SEGMENT_AFTER)
    )
    return (
        log.join(o, "site")
        .withColumn("segment", seg)
        .where(F.col("segment").isNotNull())
        .select("segment", "host", "timestamp", "request", "status", "bytes", "site")
    )


def inter_arrival(segmented: DataFrame, slice_s: int = GAP_SLICE_S) -> DataFrame:
    """Seconds since the previous request of the same segment, in (timestamp, host, request, status, bytes) order.

    Only the first request of each distinct timestamp has a gap to an earlier one; all
    others follow at 0 seconds. So the gaps are taken between distinct timestamps, which one
    aggregation finds with the first request of each, and no task sorts the requests of a
    busy time. Requests and first requests then meet by their full row, which spreads
    evenly. The timestamps are ordered in slices of time; the first of a slice takes the
    last of the previous slice from a small summary. The first row of a segment and rows
    without a batch-rule method are dropped.
    """
    details = ROW_ORDER[1:]
    times = segmented.groupBy("segment", "timestamp").agg(F.min(F.struct(*details)).alias("_first")).withColumn(
        "_slice", bucket_index("timestamp", slice_s))
    carry = times.groupBy("segment", "_slice").agg(F.max("timestamp").alias("_last")).select(
        "segment", "_slice", F.lag("_last").over(Window.partitionBy("segment").orderBy("_slice")).alias("_carry"))
    within = F.lag("timestamp").over(Window.partitionBy("segment", "_slice").orderBy("timestamp"))
    firsts = times.withColumn("_prev", within).join(carry, ["segment", "_slice"]).select(
        "segment", "timestamp", "_first.*", F.lit(0).alias("_copies"), F.lit(True).alias("_leads"),
        seconds_between("timestamp", F.coalesce("_prev", "_carry")).alias("_gap"))
    rows = segmented.select("segment", *ROW_ORDER, F.lit(1).alias("_copies"), F.lit(False).alias("_leads"),
                            F.lit(None).cast("double").alias("_gap"))
    met = rows.unionByName(firsts).groupBy("segment", *ROW_ORDER).agg(
        F.sum("_copies").cast("int").alias("_copies"), F.max("_leads").alias("_leads"), F.max("_gap").alias("_gap"))
    copies = met.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    iat = F.when(F.col("_leads") & (F.col("_copy") == 1), F.col("_gap")).otherwise(F.lit(0.0))
    return copies.withColumn("iat", iat).withColumn("method", batch_method("request")).where(
        F.col("iat").isNotNull() & F.col("method").isNotNull()).select(
        "segment", "timestamp", "host", "request", "status", "bytes", "method", "iat")


def _burst_aggs() -> dict[str, Column]:
    return {
        "rps": F.count(F.lit(1)),
        "throughput": F.sum("bytes").cast("bigint"),
        "iat_mu": F.avg("iat"),
        "iat_sigma": F.stddev_samp("iat"),
    }


def _cv(mu: Column, sigma: Column) -> Column:
    return sigma / (mu + F.lit(1e-9))


def burst_profile(gaps: DataFrame, width_s: int = 60) -> DataFrame:
    """Per segment and bucket: count, bytes, gap mean and deviation, and CV = sigma / (mu + 1e-9)."""
    s = dense_series(gaps, ["segment"], "timestamp", width_s, _burst_aggs(), {"rps": 0, "throughput": 0})
    return s.select("segment", "timestamp", "pos", "rps", "throughput", "iat_mu", "iat_sigma",
                    _cv(F.col("iat_mu"), F.col("iat_sigma")).alias("cv"))


CV_WIDTHS_MIN = (1, 3, 5, 10)


def cv_multi_window(gaps: DataFrame, widths_min: tuple[int, ...] = CV_WIDTHS_MIN) -> DataFrame:
    """CV at several widths side by side on bucket starts, all widths in one aggregation.

    Rows are replicated once per width (a handful), aggregated per (segment, width,
    bucket) and gap-filled per (segment, width); the widths are then laid side by side.
    """
    widths = F.array(*[F.lit(int(m) * 60) for m in widths_min])
    per_width = gaps.withColumn("_width_s", F.explode(widths))
    s = dense_series(per_width, ["segment", "_width_s"], "timestamp", None, _burst_aggs(),
                     {"rps": 0, "throughput": 0}, width_col="_width_s")
    s = s.withColumn("cv", _cv(F.col("iat_mu"), F.col("iat_sigma")))
    return s.groupBy("segment", "timestamp").agg(
        *[F.max(F.when(F.col("_width_s") == m * 60, F.col("cv"))).alias(f"cv_{m}min") for m in widths_min]
    )


def cv_long(multi: DataFrame, widths_min: tuple[int, ...] = CV_WIDTHS_MIN) -> DataFrame:
    """Unpivot the CV columns to (segment, width_min, column_name, value), keeping NULLs."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("width_min"), F.lit(f"cv_{m}min").alias("column_name"), F.col(f"cv_{m}min").alias("value"))
        for m in widths_min
    ]))
    return multi.select("segment", pairs.alias("_p")).select("segment", "_p.*")


def cv_summary(multi: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per segment and CV column."""
    v = F.col("value")
    return cv_long(multi).groupBy("segment", "column_name").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max"),
    )


def segment_compare(multi: DataFrame) -> DataFrame:
    """Mean CV before and after the outage per width, and the after-to-before ratio."""
    v = F.col("value")
    out = cv_long(multi).groupBy("width_min").agg(
        F.avg(F.when(F.col("segment") == SEGMENT_BEFORE, v)).alias("mean_cv_before"),
        F.avg(F.when(F.col("segment") == SEGMENT_AFTER, v)).alias("mean_cv_after"),
    )
    return out.withColumn(
        "ratio", F.try_divide(F.col("mean_cv_after"), F.nullif(F.col("mean_cv_before"), F.lit(0.0)))
    ).withColumn("width_min", F.col("width_min").cast("int"))


def error_rate(gaps: DataFrame, width_s: int = 60) -> DataFrame:
    """Per segment and minute: requests, errors (status >= 400) and their percentage, 0 when empty."""
    s = dense_series(
        gaps, ["segment"], "timestamp", width_s,
        {"total_requests": F.count(F.lit(1)), "total_errors": F.count_if(F.col("status") >= 400)},
        {"total_requests": 0, "total_errors": 0},
    )
    rate = F.when(F.col("total_requests") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("total_errors") / F.col("total_requests")
    )
    return s.select("segment", "timestamp", "total_requests", "total_errors", rate.alias("error_rate"))


def iat_band_share(gaps: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Per segment, the share of gaps inside the closed band [lo, hi] seconds, in percent."""
    out = gaps.groupBy("segment").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_if(F.col("iat").between(lo, hi)).alias("in_band"),
    )
    return out.withColumn("pct", F.lit(100.0) * F.col("in_band") / F.col("gaps"))


LAG_STEPS = (1, 3, 5, 10, 15, 60)


def lag_features(profile: DataFrame, columns=("rps", "throughput", "cv"), lags=LAG_STEPS) -> DataFrame:
    """Value of each column exactly n buckets earlier on the segment's dense axis."""
    w = Window.partitionBy("segment").orderBy("timestamp")
    extra = [F.lag(c, n).over(w).alias(f"{c}_lag_{n}") for c in columns for n in lags]
    return profile.select("segment", "timestamp", *columns, *extra)


GRID_POINTS = 200


def kernel_density(values: DataFrame, group: list[str], value: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per group on a grid of ``points`` from min - 3h to max + 3h.

    Bandwidth h = s * n^(-1/5) with s the sample deviation. Values are first reduced
    to (value, multiplicity) and joined with the grid (``points`` rows per group);
    per-grid-point sums are partially aggregated before they are shuffled.
    """
    v = values.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = v.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_m"))
    stats = v.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_h", h)
    start = F.col("_lo") - F.lit(3.0) * F.col("_h")
    step = (F.col("_hi") - F.col("_lo") + F.lit(6.0) * F.col("_h")) / F.lit(float(points - 1))
    grid = stats.select(
        *group, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"), start.alias("_x0"), step.alias("_dx")
    ).select(*group, "_n", "_h", "point_index", (F.col("_x0") + F.col("point_index") * F.col("_dx")).alias("x"))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    contrib = F.col("_m") * F.exp(F.lit(-0.5) * z * z)
    dens = counted.join(grid, group).groupBy(*group, "point_index", "x", "_n", "_h").agg(
        F.sum(contrib).alias("_k")
    )
    import math
    return dens.select(
        *group, F.col("point_index").cast("int").alias("point_index"), "x",
        (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


MAX_LAG = 70


def autocorrelation(series: DataFrame, group: list[str], order: str, value: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Sample autocorrelation at lags 0..max_lag with the 95% band, per group.

    NULL values are removed, so lags count the remaining rows. The input is one row
    per bucket, so each group's series is bounded by its time span; one shuffle puts
    a group in one partition, where ``lead`` gives every lagged product in a single
    ordered pass and one aggregation sums them (partition-local, no second shuffle).
    """
    v = series.select(*group, order, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    whole = Window.partitionBy(*group)
    d = v.select(*group, order, (F.col("_x") - F.avg("_x").over(whole)).alias("_d"), F.count(F.lit(1)).over(whole).alias("_n"))
    w = Window.partitionBy(*group).orderBy(order)
    prods = [(F.col("_d") * F.lead("_d", k).over(w)).alias(f"_p{k}") for k in range(max_lag + 1)]
    sums = d.select(*group, "_n", *prods).groupBy(*group).agg(
        F.first("_n").alias("_n"), *[F.sum(f"_p{k}").alias(f"_c{k}") for k in range(max_lag + 1)]
    )
    lags = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_c{k}").alias("_c")) for k in range(max_lag + 1)]))
    long = sums.select(*group, "_n", F.col("_c0"), lags.alias("_l")).select(*group, "_n", "_c0", "_l.lag", "_l._c")
    acf = long.where(F.col("_c").isNotNull() & (F.col("_c0") != 0)).withColumn("acf", F.col("_c") / F.col("_c0"))
    wl = Window.partitionBy(*group).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))).over(wl)
    band = F.when(F.col("lag") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * F.coalesce(sq, F.lit(0.0))) / F.col("_n"))
    )
    return acf.select(*group, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"))
