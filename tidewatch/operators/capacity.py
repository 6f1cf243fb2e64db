"""Capacity planning over controller ticks: replica rules, the cooldown replay and health.

The replica rules are plain column arithmetic (``when``/``ceil``/``least``/``greatest``)
and stay inside whole-stage code generation. The cooldown replay is a sequential fold
per deployment; it runs as a grouped ``applyInPandas`` on one row per tick, so its
input is bounded by a deployment's lifetime divided by the tick period and the
deployments are spread over all executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


PROACTIVE = "PROACTIVE"
REACTIVE = "REACTIVE (Fallback)"

# Load status labels of the health panel, first match wins.
STATUS_OVERLOAD = "OVERLOAD (SCALING UP)"
STATUS_HEAVY = "HEAVY LOAD"
STATUS_UNDERUTILIZED = "UNDERUTILIZED (SCALING DOWN)"
STATUS_HEALTHY = "HEALTHY"


def unique_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick_id (repeated ticks are identical copies).

    Rows are first hash-partitioned by deployment; the de-duplication on
    (deployment, tick_id) and every later per-deployment window reuse that
    partitioning, so the tick log is shuffled once.
    """
    return ticks.repartition("deployment").dropDuplicates(["deployment", "tick_id"])


def decision_rows(ticks: DataFrame, policy: DataFrame, keep_first: bool = False) -> DataFrame:
    """Ticks with demand (this tick's rate) and forecast (the previous tick's rate).

    Each deployment's first tick has no forecast and is left out unless ``keep_first``. The policy of the
    tick's service is attached (policy tables are one row per service and are
    joined as Spark sees fit).
    """
    w = Window.partitionBy("deployment").orderBy("tick_at", "tick_id")
    rows = (
        unique_ticks(ticks)
        .withColumn("forecast", F.lag("window_rps").over(w))
        .withColumn("_pos", F.row_number().over(w))
        .where((F.col("_pos") > 1) | F.lit(keep_first))
        .drop("_pos")
        .withColumn("demand", F.col("window_rps"))
    )
    return rows.join(policy, "service")


def proactive_replicas(forecast: Column, capacity: Column, buffer: Column, min_replicas: Column) -> Column:
    """ceil((forecast / capacity) * (1 + buffer)) in doubles; the minimum for forecast <= 0."""
    return F.when(forecast <= 0, min_replicas).otherwise(
        F.ceil((forecast / capacity) * (F.lit(1.0) + buffer)).cast("int")
    )


def reactive_replicas(demand: Column, capacity: Column, min_replicas: Column) -> Column:
    """ceil(demand / capacity), without buffer; the minimum for demand <= 0."""
    return F.when(demand <= 0, min_replicas).otherwise(F.ceil(demand / capacity).cast("int"))


def relative_deviation(demand: Column, forecast: Column) -> Column:
    """|demand - forecast| / demand, NULL when demand is 0."""
    return F.try_divide(F.abs(demand - forecast), F.nullif(demand, F.lit(0.0)))


def is_anomaly(deviation: Column, tolerance: Column) -> Column:
    return F.coalesce(deviation > tolerance, F.lit(False))


def with_desired(df: DataFrame, demand="demand", forecast="forecast") -> DataFrame:
    """Add proactive, reactive, deviation, is_anomaly, mode and clamped desired columns.

    ``df`` carries demand and forecast (requests per second) and the policy columns
    capacity_rps, scale_buffer, deviation_tolerance, min_replicas and max_replicas.
    """
    d, f = F.col(demand), F.col(forecast)
    out = (
        df.withColumn("proactive", proactive_replicas(f, F.col("capacity_rps"), F.col("scale_buffer"), F.col("min_replicas")))
        .withColumn("reactive", reactive_replicas(d, F.col("capacity_rps"), F.col("min_replicas")))
        .withColumn("deviation", relative_deviation(d, f))
        .withColumn("is_anomaly", is_anomaly(F.col("deviation"), F.col("deviation_tolerance")))
    )
    raw = F.when(F.col("is_anomaly"), F.col("reactive")).otherwise(F.col("proactive"))
    return out.withColumn(
        "mode", F.when(F.col("is_anomaly"), F.lit(REACTIVE)).otherwise(F.lit(PROACTIVE))
    ).withColumn("desired", F.greatest(F.col("min_replicas"), F.least(raw, F.col("max_replicas"))))


REPLAY_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("tick_us", T.LongType()),
    T.StructField("desired", T.IntegerType()),
    T.StructField("replicas", T.IntegerType()),
    T.StructField("action", T.StringType()),
])


def held_counts(desired: np.ndarray, times: np.ndarray, cool: np.ndarray, count: int,
                last_down: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Replica count and action at each tick under the cooldown rule, see :func:`replay_cooldown`."""
    n = len(desired)
    replicas = np.empty(n, dtype=np.int64)
    actions = np.empty(n, dtype=object)
    for i in range(n):
        d = int(desired[i])
        if d > count:
            count, act = d, "up"
        elif d < count:
            if last_down is None or times[i] - last_down >= cool[i]:
                count, act, last_down = d, "down", times[i]
            else:
                act = "held"
        else:
            act = "none"
        replicas[i] = count
        actions[i] = act
    return replicas.astype(np.int32), actions


def replay_rows(pdf: pd.DataFrame, start: int, carry: tuple[str, ...], strategies: tuple[str, ...] = ()) -> pd.DataFrame:
    """The cooldown rule on the ticks of one key, see :func:`replay_cooldown`."""
    pdf = pdf.sort_values(["tick_us", "tick_id"], kind="stable")
    times = pdf["tick_us"].to_numpy()
    cool = pdf["cooldown_us"].to_numpy()
    count = start
    last_down = None
    if len(pdf) and "start_replicas" in pdf.columns and pd.notna(pdf["start_replicas"].iloc[0]):
        count = int(pdf["start_replicas"].iloc[0])
        first_down = pdf["start_last_down_us"].iloc[0]
        last_down = None if pd.isna(first_down) else int(first_down)
    if strategies:
        counts = {name: held_counts(pdf[name].to_numpy(), times, cool, count, last_down)[0] for name in strategies}
    else:
        desired = pdf["desired"].to_numpy()
        replicas, actions = held_counts(desired, times, cool, count, last_down)
        counts = {"desired": desired.astype(np.int32), "replicas": replicas, "action": actions}
    return pd.DataFrame({
        "tick_id": pdf["tick_id"].to_numpy(),
        "key": pdf["key"].to_numpy(),
        "tick_us": times,
        **counts,
        **{f"carry_{name}": pdf[f"carry_{name}"].to_numpy() for name in carry},
    })


def replay_cooldown(df: DataFrame, key: str, time_col: str, start: int = 1, carry: tuple[str, ...] = (),
                    strategies: tuple[str, ...] = ()) -> DataFrame:
    """Replay the replica count per ``key`` in time order.

    Input columns: tick_id, ``key``, ``time_col``, desired, cooldown_s. Scale-ups
    apply at once; a scale-down applies only when no scale-down happened yet or at
    least cooldown_s seconds passed since the last one (a scale-up never restarts
    the cooldown); otherwise the count is held. The count starts at ``start``, or,
    when the input carries them, at ``start_replicas`` with the last scale-down at
    ``start_last_down`` (the state left by an earlier replay). The columns in ``carry``
    stay with their rows.

    ``strategies`` names columns of desired counts to compare, in place of ``desired``. Each
    is replayed on its own, and its column then holds the replica count instead.
    """
    extra = []
    if "start_replicas" in df.columns:
        extra = [
            F.col("start_replicas").cast("int").alias("start_replicas"),
            F.unix_micros(F.col("start_last_down")).alias("start_last_down_us"),
        ]
    prepared = df.select(
        F.col("tick_id").cast("bigint").alias("tick_id"),
        F.col(key).alias("key"),
        F.unix_micros(F.col(time_col)).alias("tick_us"),
        *[F.col(name).cast("int").alias(name) for name in strategies or ("desired",)],
        (F.col("cooldown_s").cast("bigint") * F.lit(1_000_000)).alias("cooldown_us"),
        *extra,
        *[F.col(name).alias(f"carry_{name}") for name in carry],
    )
    counts = [T.StructField(name, T.IntegerType()) for name in strategies] or REPLAY_SCHEMA.fields[3:]
    schema = T.StructType([*REPLAY_SCHEMA.fields[:3], *counts, *[prepared.schema[f"carry_{name}"] for name in carry]])
    out = prepared.groupBy("key").applyInPandas(lambda pdf: replay_rows(pdf, start, carry, strategies), schema)
    return out.select(
        "tick_id",
        F.col("key").alias(key),
        F.timestamp_micros("tick_us").alias(time_col),
        *[field.name for field in counts],
        *[F.col(f"carry_{name}").alias(name) for name in carry],
    )


def health(rps: Column, replicas: Column, capacity: Column, latency: Column) -> dict[str, Column]:
    """Health panel figures for a load of ``rps`` on ``replicas`` of ``capacity`` each."""
    cap_total = replicas * capacity
    utilisation = F.when(cap_total == 0, F.lit(0.0)).otherwise(F.try_divide(F.lit(100.0) * rps, cap_total))
    needed = F.ceil(F.try_divide(rps, capacity)).cast("int")
    status = (
        F.when(needed > replicas, F.lit(STATUS_OVERLOAD))
        .when(utilisation > 80, F.lit(STATUS_HEAVY))
        .when((utilisation < 30) & (replicas > 1), F.lit(STATUS_UNDERUTILIZED))
        .otherwise(F.lit(STATUS_HEALTHY))
    )
    load_band = F.when(utilisation > 100, F.lit("red")).when(utilisation > 75, F.lit("amber")).otherwise(F.lit("blue"))
    latency_level = (
        F.when(latency.isNull(), F.lit(None).cast("string"))
        .when(latency > 500, F.lit("critical"))
        .when(latency > 200, F.lit("warning"))
        .otherwise(F.lit("normal"))
    )
    return {
        "utilisation": utilisation,
        "needed": needed,
        "status": status,
        "load_band": load_band,
        "latency_level": latency_level,
        "at_max": replicas >= 10,
        "mismatch": needed != replicas,
    }


def cluster_health(ticks: DataFrame, policy: DataFrame) -> DataFrame:
    """Classify each tick with a replica count by load status, utilisation band and latency level."""
    t = unique_ticks(ticks).where(F.col("replicas_running").isNotNull()).join(policy, "service")
    h = health(F.col("window_rps"), F.col("replicas_running"), F.col("capacity_rps"), F.col("mean_latency_ms"))
    return t.select(
        "tick_id", "deployment", "service", "tick_at",
        h["utilisation"].alias("utilisation"),
        h["needed"].alias("needed"),
        h["status"].alias("status"),
        h["load_band"].alias("load_band"),
        h["latency_level"].alias("latency_level"),
        h["at_max"].alias("at_max"),
        h["mismatch"].alias("mismatch"),
    )


def ratio_replicas(ticks: DataFrame, policy: DataFrame) -> DataFrame:
    """Default ratio rule: ceil(load per replica / target * replicas), clamped to the limits."""
    t = (
        unique_ticks(ticks)
        .where(F.col("replicas_running").isNotNull() & (F.col("replicas_running") > 0))
        .join(policy, "service")
    )
    metric = F.col("window_rps") / F.col("replicas_running")
    raw = F.ceil(metric / F.col("capacity_rps") * F.col("replicas_running")).cast("int")
    return t.select(
        "tick_id", "deployment", "tick_at",
        metric.alias("metric"),
        F.greatest(F.col("min_replicas"), F.least(raw, F.col("max_replicas"))).alias("desired"),
    )


STATE_STABLE = "STABLE"
STATE_UP = "SCALING_UP"
STATE_DOWN = "SCALING_DOWN"
STATE_PANIC = "PANIC"

STATES_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("state", T.StringType()),
])


def _states_group(pdf: pd.DataFrame, up_cool_us: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["tick_us", "tick_id"], kind="stable")
    n = len(pdf)
    out = np.empty(n, dtype=object)
    last_up = None
    last_down = None
    t = pdf["tick_us"].to_numpy()
    panic = pdf["panic"].to_numpy()
    want_up = pdf["want_up"].to_numpy()
    want_down = pdf["want_down"].to_numpy()
    down_cool = pdf["down_cooldown_us"].to_numpy()
    for i in range(n):
        if panic[i]:
            out[i], last_up = STATE_PANIC, t[i]
        elif want_up[i] and (last_up is None or t[i] - last_up >= up_cool_us):
            out[i], last_up = STATE_UP, t[i]
        elif want_down[i] and (last_down is None or t[i] - last_down >= down_cool[i]):
            out[i], last_down = STATE_DOWN, t[i]
        else:
            out[i] = STATE_STABLE
    return pd.DataFrame({"tick_id": pdf["tick_id"].to_numpy(), "state": out})


def scaling_states(ticks: DataFrame, key: str, up_cooldown_s: int) -> DataFrame:
    """STABLE, SCALING_UP, SCALING_DOWN or PANIC per tick, folded per ``key`` in time order.

    Input columns: tick_id, ``key``, tick_at, panic, want_up, want_down, cooldown_s
    (the scale-down cooldown). PANIC fires at once and counts as a scale-up; a
    scale-up needs ``up_cooldown_s`` since the previous one, a scale-down
    cooldown_s since the previous scale-down.
    """
    prepared = ticks.select(
        "tick_id", F.col(key).alias("key"), F.unix_micros("tick_at").alias("tick_us"),
        F.coalesce("panic", F.lit(False)).alias("panic"),
        F.coalesce("want_up", F.lit(False)).alias("want_up"),
        F.coalesce("want_down", F.lit(False)).alias("want_down"),
        (F.col("cooldown_s").cast("bigint") * F.lit(1_000_000)).alias("down_cooldown_us"),
    )
    cool = int(up_cooldown_s) * 1_000_000
    return prepared.groupBy("key").applyInPandas(lambda pdf: _states_group(pdf, cool), STATES_SCHEMA)
