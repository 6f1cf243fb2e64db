"""Forecasting features over dense request-rate series.

Every function takes a dense series (one row per key and bucket, with ``pos`` the
0-based position on the key's axis) and the key columns. Lags and rolling frames
are window functions partitioned by key: their input is one row per bucket, so a
key's partition is bounded by its time span divided by the bucket width, however
many requests the key received.

The exponential averages use a blocked scan (:func:`ewma_past`) instead of a
sequential loop, so even one very long series is computed in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import max_of, mean_of, min_of, sample_std

SLOW_ALPHA = 0.02
FAST_ALPHA = 0.15
BASELINE_SLOW_WEIGHT = 0.7
BASELINE_FAST_WEIGHT = 0.3
EPS_STRENGTH = 1e-5

EWMA_BLOCK = 1024
# A share of exp(-42) is below the precision of a double: older blocks change no average.
NEGLIGIBLE = 42


def _w(keys: list[str], order: str = "pos") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def ewma_past(series: DataFrame, keys: list[str], value: str, alphas: dict[str, float],
              block: int = EWMA_BLOCK) -> DataFrame:
    """Exponential averages of past values only: e[0] NULL, e[1] = y[0], e[t] = (1-a) e[t-1] + a y[t-1].

    Blocked parallel scan. With q = 1 - a, a block of ``block`` buckets maps the
    average entering it, s, to q^n s + Z, where Z is the block's own contribution
    from a zero start. Z is computed per block with one aggregation; the entering
    average of each block is the decayed sum of the Z of the blocks before it that still count
    (and of y[0], which seeds the average), added up over spans of 1, 2, 4 and so on blocks. Inside a block a running sum finishes every
    bucket. Only per-block rows are ever grouped per key; no task holds a whole series.

    ``series`` needs ``keys``, ``pos`` and ``value``; one column per entry of
    ``alphas`` is added.
    """
    y = F.col(value).cast("double")
    b = F.floor(F.col("pos") / F.lit(block)).cast("bigint")
    p = F.pmod(F.col("pos"), F.lit(block))
    rows = series.withColumn("_b", b).withColumn("_p", p)
    w_in = Window.partitionBy(*keys, "_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    qs = {name: 1.0 - a for name, a in alphas.items()}
    for name, q in qs.items():
        rows = rows.withColumn(f"_S_{name}", F.sum(y * F.pow(F.lit(q), -F.col("_p"))).over(w_in))

    blocks = rows.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_nb"),
        *[F.sum(y * F.pow(F.lit(q), -F.col("_p"))).alias(f"_T_{name}") for name, q in qs.items()],
    ).select(
        *keys, "_b",
        *[(F.lit(alphas[name]) * F.pow(F.lit(q), F.col("_nb") - 1) * F.col(f"_T_{name}")).alias(f"_Z_{name}")
          for name, q in qs.items()],
    )
    seed = rows.where(F.col("pos") == 0).select(
        *keys, F.lit(-1).cast("bigint").alias("_b"), *[y.alias(f"_Z_{name}") for name in qs]
    )
    back = 1 + max(math.ceil(NEGLIGIBLE / (-block * math.log(q))) for q in qs.values())
    w_fold = Window.partitionBy(*keys).orderBy("_b")
    entering, span = blocks.unionByName(seed), 1
    while span < back:
        older = {name: F.lag(f"_Z_{name}", span).over(w_fold) * F.lit(q ** (block * span)) for name, q in qs.items()}
        entering = entering.select(*keys, "_b", *[(F.col(f"_Z_{name}") + F.coalesce(older[name], F.lit(0.0))).alias(f"_Z_{name}")
                                                  for name in qs])
        span *= 2
    entering = entering.select(*keys, "_b", *[F.coalesce(F.lag(f"_Z_{name}", 1).over(w_fold), F.lit(0.0)).alias(f"_in_{name}")
                                              for name in qs]).where(F.col("_b") >= 0)
    out = rows.join(entering, [*keys, "_b"])
    for name, q in qs.items():
        a = alphas[name]
        val = F.pow(F.lit(q), F.col("_p")) * F.col(f"_in_{name}") + F.lit(a) * F.pow(F.lit(q), F.col("_p") - 1) * F.coalesce(
            F.col(f"_S_{name}"), F.lit(0.0)
        )
        out = out.withColumn(name, F.when(F.col("pos") == 0, F.lit(None).cast("double")).otherwise(val))
    return out.drop("_b", "_p", *[f"_S_{n}" for n in qs], *[f"_in_{n}" for n in qs])


def with_baseline(rate: DataFrame, keys: list[str], value: str = "request_rate") -> DataFrame:
    """Slow (0.02) and fast (0.15) past averages, baseline = 0.7 slow + 0.3 fast, residual = y - baseline."""
    e = ewma_past(rate, keys, value, {"ewma_slow": SLOW_ALPHA, "ewma_fast": FAST_ALPHA})
    baseline = F.lit(BASELINE_SLOW_WEIGHT) * F.col("ewma_slow") + F.lit(BASELINE_FAST_WEIGHT) * F.col("ewma_fast")
    return e.withColumn("baseline", baseline).withColumn("residual", F.col(value) - F.col("baseline"))


def with_previous(df: DataFrame, col: str, n: int, keys: list[str], prefix: str) -> DataFrame:
    """Add ``{prefix}1`` .. ``{prefix}n``: the value 1..n buckets earlier as doubles (NULL where missing).

    Later stages refer to these columns by name, which keeps every expression small
    (the optimizer never sees one lag expression copied into many formulas).
    """
    w = _w(keys)
    return df.select("*", *[F.lag(F.col(col), k).over(w).cast("double").alias(f"{prefix}{k}") for k in range(1, n + 1)])


ROLL_FUNCTIONS = {"mean": mean_of, "std": sample_std, "max": max_of, "min": min_of}


def with_rolling(df: DataFrame, prefix: str, sizes=(3, 5), stats=("mean", "std", "max", "min")) -> DataFrame:
    """Statistics of the n previous buckets from the ``prefix`` lag columns; NULL unless all n exist."""
    cols = []
    for n in sizes:
        values = [F.col(f"{prefix}{k}") for k in range(1, n + 1)]
        for s in stats:
            cols.append(ROLL_FUNCTIONS[s](values).alias(f"roll_{s}_{n}"))
    return df.select("*", *cols)


DYNAMICS = ["diff_1", "diff_2", "acceleration", "abs_diff_1", "burst_strength", "range_expand"]


def with_dynamics(df: DataFrame, prefix: str) -> DataFrame:
    """Differences of the previous buckets, acceleration, burst strength and range expansion.

    Needs the ``prefix`` lag columns 1..3 and roll_std_3, roll_max_5, roll_min_5.
    """
    p1, p2, p3 = (F.col(f"{prefix}{k}") for k in (1, 2, 3))
    step1 = df.select("*", (p1 - p2).alias("diff_1"), (p1 - p3).alias("diff_2"))
    step2 = step1.select(
        "*", (F.col("diff_1") - F.col("diff_2")).alias("acceleration"), F.abs("diff_1").alias("abs_diff_1")
    )
    return step2.select(
        "*",
        (F.col("abs_diff_1") / (F.col("roll_std_3") + F.lit(EPS_STRENGTH))).alias("burst_strength"),
        (F.col("roll_max_5") - F.col("roll_min_5")).alias("range_expand"),
    )


RESIDUAL_FEATURES = [
    "ewma_slow", "ewma_fast", "lag_1", "lag_2", "lag_3", "lag_5",
    "roll_std_3", "roll_max_3", "roll_min_3", "roll_std_5", "roll_max_5", "roll_min_5",
    "diff_1", "diff_2", "acceleration", "abs_diff_1", "burst_strength", "range_expand",
]

DIRECT_FEATURES = [
    "lag_1", "lag_2", "lag_3", "lag_5", "lag_10",
    "roll_mean_3", "roll_std_3", "roll_max_3", "roll_mean_5", "roll_std_5", "roll_max_5",
    "diff_1", "abs_diff_1", "hour", "minute", "hour_sin", "hour_cos",
]


def residual_features(rate: DataFrame, keys: list[str], value: str = "request_rate") -> DataFrame:
    """The 18-feature table on the residual of the exponential baseline, labelled with the residual.

    Rows with any missing feature are dropped, which removes each key's first 6 buckets.
    """
    base = with_baseline(rate, keys, value)
    staged = with_previous(base, "residual", 5, keys, "_r")
    staged = with_rolling(staged, "_r", stats=("std", "max", "min"))
    staged = with_dynamics(staged, "_r")
    out = staged.select(
        *base.columns,
        *[F.col(f"_r{k}").alias(f"lag_{k}") for k in (1, 2, 3, 5)],
        *[c for c in RESIDUAL_FEATURES if c.startswith("roll_")],
        *DYNAMICS,
    )
    return out.dropna(subset=["baseline", "residual", *RESIDUAL_FEATURES])


def direct_features(rate: DataFrame, keys: list[str], value: str = "request_rate") -> DataFrame:
    """The 17-feature table on raw counts with UTC calendar terms, labelled with the count.

    Rows with any missing feature are dropped, which removes each key's first 10 buckets.
    """
    staged = with_previous(rate, value, 10, keys, "_y")
    staged = with_rolling(staged, "_y", stats=("mean", "std", "max"))
    hour = F.hour("timestamp")
    angle = F.lit(2 * math.pi) * hour / F.lit(24.0)
    out = staged.select(
        *rate.columns,
        *[F.col(f"_y{k}").alias(f"lag_{k}") for k in (1, 2, 3, 5, 10)],
        "roll_mean_3", "roll_std_3", "roll_max_3", "roll_mean_5", "roll_std_5", "roll_max_5",
        (F.col("_y1") - F.col("_y2")).alias("diff_1"),
        F.abs(F.col("_y1") - F.col("_y2")).alias("abs_diff_1"),
        hour.cast("int").alias("hour"),
        F.minute("timestamp").cast("int").alias("minute"),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
    )
    return out.dropna(subset=DIRECT_FEATURES)


def naive_forecast(rate: DataFrame, keys: list[str], value: str = "request_rate") -> DataFrame:
    """Forecast each bucket as the previous bucket's value times 1.0, NULL for a key's first bucket."""
    return rate.withColumn("actual", F.col(value).cast("double")).withColumn(
        "forecast", F.lag(F.col(value), 1).over(_w(keys)).cast("double") * F.lit(1.0)
    )


def regression_metrics(scored: DataFrame, keys: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MSE, MAE, RMSE, R squared and MAPE (a fraction over |actual| > 1e-8) per key, one aggregation."""
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    out = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.when(F.abs(a) > 1e-8, F.abs(err) / F.abs(a))).alias("mape"),
    )
    r2 = F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - F.col("_sse") / F.col("_sst")
    )
    return out.select(*keys, "n", "mse", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"), "mape")
