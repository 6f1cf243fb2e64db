"""Structured Streaming jobs over the request message stream.

* ingest: messages -> normalized points appended to a Parquet sink with a
  checkpoint; readers de-duplicate points by identity (highest entry_id wins), so a
  restart that re-delivers messages changes nothing.
* windowed metrics: the stream is first upserted by point identity (a stateful
  aggregation bounded by the event-time watermark), then aggregated into tumbling
  or sliding windows in append mode, so each window is written once, when the
  watermark closes it. When a finite run ends, the windows that are still open are
  taken from the saved state of the two aggregations; messages are read once.
* scaling: a second stream follows the closed sliding windows. Each service has a keyed state
  with its replica count, last scale-down and last tick; timers emit silent ticks.
* status: a stream of its own over the stored decisions.

Every job takes its output folder from the caller or makes a new one under the
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tidewatch.operators import capacity as cap
from tidewatch.operators import monitor as mon
from tidewatch.session import ensure_utc, names_in, run_dir, stored
from tidewatch.sources import events as ev
from tidewatch.sources.tables import REQUEST_EVENTS, read_table, table_path

LATENESS = "10 minutes"
TUMBLING_S = 1
SLIDING_SIZE_S = 30
SLIDING_STEP_S = 10
BATCH_BYTES = 128 << 20
#: Whether Spark adds a batch without messages to write the windows that the last ones closed.
CLOSING_BATCH = "spark.sql.streaming.noDataMicroBatches.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"
#: Most partitions of a stream's state. It holds what a batch or two bring, so a longer backlog needs
#: more batches, not more partitions. Every task reports on all partitions of its state: what Spark's
#: driver gets from a batch grows with the square of their number.
STATE_PARTITIONS = 24


def message_stream(spark: SparkSession, tables_dir: str, bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """The stored request messages read as a file stream, oldest files first.

    A micro-batch takes files up to ``bytes_per_trigger``, one at least, or all that wait if it
    is None. Each batch saves every partition of the state, so a backlog of many small files
    needs few batches.
    """
    ensure_utc(spark)
    path = table_path(tables_dir, "request_events")
    glob = f"{path[:-1]}[{path[-1]}]"
    limit = {} if bytes_per_trigger is None else {"maxBytesPerTrigger": bytes_per_trigger}
    return (
        spark.readStream.schema(REQUEST_EVENTS)
        .options(latestFirst="false", **limit)
        .parquet(glob)
    )


@contextmanager
def stream_settings(spark: SparkSession, closing_batch: bool = True) -> Iterator[None]:
    """The session settings for the start of a stream, which keeps its own copy of them."""
    partitions = min(int(spark.conf.get(PARTITIONS)), STATE_PARTITIONS)
    settings = {PARTITIONS: str(partitions), CLOSING_BATCH: str(closing_batch).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def start_ingest(points: DataFrame, store_dir: str, checkpoint_dir: str, closing_batch: bool = True, **trigger) -> StreamingQuery:
    """Append normalized points (with entry_id) to a Parquet store, checkpointed."""
    trigger = trigger or {"availableNow": True}
    with stream_settings(points.sparkSession, closing_batch):
        return (
            points.writeStream.format("parquet")
            .option("path", store_dir)
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )


def stored_points(spark: SparkSession, store_dir: str) -> DataFrame:
    """The point store read back, one row per identity (fields of the highest entry_id)."""
    return ev.upsert(spark.read.parquet(store_dir))


def stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the whole message stream into a restartable point store and return its points."""
    out = out_dir or run_dir(spark, "stream-ingest")
    q = start_ingest(ev.normalize(message_stream(spark, tables_dir)), f"{out}/points", f"{out}/checkpoint")
    q.awaitTermination()
    return stored_points(spark, f"{out}/points").select(*ev.IDENTITY, *ev.POINT_FIELDS)


#: The sums that window metrics come from, with their types. Sliding load needs the first two.
SUMS = {"n": "bigint", "latency": "double", "bytes": "bigint", "requests": "bigint", "errors": "bigint"}
LOAD_SUMS = ["n", "latency"]
#: The point fields that sums are made of, with their types and those sums.
SUMMED = {"latency": ("double", {"n", "latency"}), "count": ("bigint", {"requests", "errors"}), "bytes": ("bigint", {"bytes"})}


def summed_fields(names: list[str]) -> list[str]:
    """The point fields that the named sums need."""
    return [field for field, (_, sums) in SUMMED.items() if sums & set(names)]


def identity_points(messages: DataFrame, names: list[str], lateness: str = LATENESS) -> DataFrame:
    """Streaming upsert by point identity, with the fields that the named sums need.

    They are those of the highest entry_id; the watermark bounds the state. Each field is
    kept as a plain number, so points are grouped by hash instead of being sorted.
    """
    fields = summed_fields(names)
    return (
        ev.normalize(messages, fields).withWatermark("time", lateness)
        .groupBy(*ev.IDENTITY)
        .agg(*[F.max_by(f, "entry_id").alias(f) for f in fields])
    )


def window_sums(points: DataFrame, names: list[str], size_s: int, step_s: int | None = None) -> DataFrame:
    """The named sums per service and window."""
    window = F.window("time", f"{size_s} seconds", f"{step_s or size_s} seconds")
    errors = F.when(mon.is_error_status(F.col("status")), F.col("count"))
    sums = {"n": F.count("latency"), "latency": F.sum("latency"), "bytes": F.sum("bytes"), "requests": F.sum("count"),
            "errors": F.sum(errors)}
    return points.groupBy("service", window.alias("window")).agg(*[sums[name].alias(name) for name in names])


def tumbling_metrics(sums: DataFrame, width_s: int = TUMBLING_S) -> DataFrame:
    """Rate, latency, error rate and throughput per service in tumbling windows labelled by end."""
    w = float(width_s)
    return sums.select(
        "service",
        F.col("window.end").alias("window_end"),
        (F.col("n") / F.lit(w)).alias("rps"),
        F.try_divide("latency", "n").alias("latency"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("errors"), F.col("requests")), F.lit(0.0)).alias("error_rate"),
        F.coalesce(F.col("bytes") / F.lit(w) / F.lit(1024.0), F.lit(0.0)).alias("throughput"),
    )


def sliding_load(sums: DataFrame, size_s: int = SLIDING_SIZE_S) -> DataFrame:
    """Requests, rate and mean latency per service and sliding window labelled by end."""
    return sums.select("service", F.col("window.end").alias("window_end"), F.col("n").alias("requests"),
                       (F.col("n") / F.lit(float(size_s))).alias("rps"), F.try_divide("latency", "n").alias("latency"))


def open_windows(spark: SparkSession, checkpoint: str, names: list[str], size_s: int,
                 step_s: int | None = None) -> DataFrame | None:
    """The sums of the windows that a stopped stream has not closed yet, from its saved state.

    Points that wait for later copies of themselves are in the state of the first
    aggregation, the sums of earlier ones in that of the second. None before the first batch.
    """
    if not any(name.isdigit() for name in names_in(spark, f"{checkpoint}/commits")):
        return None
    state = spark.read.format("statestore")
    points = spark.read.format("state-metadata").load(checkpoint).agg(F.max("operatorId")).first()[0]
    fields = ", ".join(f"{f}: {SUMMED[f][0]}, {f}_entry: bigint" for f in summed_fields(names))
    waiting = state.option("operatorId", points).load(checkpoint).select(
        "key.*", F.col("value").cast(f"struct<{fields}>").alias("v")).select(*ev.IDENTITY, "v.*")
    begun = state.option("operatorId", points - 1).load(checkpoint).select(
        "key.*", F.col("value").cast(f"struct<{', '.join(f'{n}: {SUMS[n]}' for n in names)}>").alias("v")).select("service", "window", "v.*")
    both = begun.unionByName(window_sums(waiting, names, size_s, step_s))
    sums = both.groupBy("service", "window").agg(*[F.sum(name).alias(name) for name in names])
    return stored(sums, "open-windows")


def windowed(spark: SparkSession, tables_dir: str, out: str, metrics: Callable[[DataFrame, int], DataFrame],
             names: list[str], size_s: int, step_s: int | None = None) -> DataFrame:
    """Run an append-mode windowed stream to the end of its input, then add the windows still open.

    The windows that the last messages close count as open until the next run: an extra batch
    that only moves them from the state to the output would take as long as one with messages.
    """
    points = identity_points(message_stream(spark, tables_dir), names)
    stream = metrics(window_sums(points, names, size_s, step_s), size_s)
    start_ingest(stream, f"{out}/closed", f"{out}/checkpoint", closing_batch=False).awaitTermination()
    sums = open_windows(spark, f"{out}/checkpoint", names, size_s, step_s)
    closed = spark.read.schema(stream.schema).parquet(f"{out}/closed")
    return closed if sums is None else closed.unionByName(metrics(sums, size_s))


def stream_tumbling_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            width_s: int = TUMBLING_S) -> DataFrame:
    """Live metrics per service in 1-second tumbling windows, maintained from the message stream."""
    return windowed(spark, tables_dir, out_dir or run_dir(spark, "stream-tumbling"), tumbling_metrics, list(SUMS), width_s)


def stream_sliding_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate and mean latency per service over 30 s windows sliding by 10 s, from the message stream."""
    return windowed(spark, tables_dir, out_dir or run_dir(spark, "stream-sliding"), sliding_load, LOAD_SUMS,
                    SLIDING_SIZE_S, SLIDING_STEP_S)


STEP_US = SLIDING_STEP_S * 1_000_000
DECISION = ("service string, tick_at timestamp, demand double, desired int, replicas int, action string, "
            "current_latency double, silent boolean")
SCALER = "last_us long, replicas int, last_down_us long, idle int, cooldown_us long"


def with_policy(windows: DataFrame, policy: DataFrame) -> DataFrame:
    """Windows with the replicas that their load asks for and those of a silent tick (``idle``)."""
    idle = cap.with_desired(policy.withColumn("demand", F.lit(0.0)).withColumn("forecast", F.lit(0.0)))
    known = policy.join(idle.select("service", F.col("desired").alias("idle")), "service")
    return cap.with_desired(windows.withColumn("demand", F.col("rps")).withColumn("forecast", F.col("rps")).join(known, "service"))


def scale_service(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Decide the ticks of one service up to the watermark and keep what the next ones need.

    Called with newly closed windows, or by its timer when none came: ticks without a
    window are silent and have no demand.
    """
    last, replicas, last_down, idle, cooldown = state.get if state.exists else (None, 1, None, 0, 0)
    frames = [f for f in frames if len(f)]
    rows = pd.concat(frames) if frames else pd.DataFrame({c: [] for c in ("tick_us", "demand", "latency", "desired")})
    if frames:
        idle, cooldown = int(rows["idle"].iloc[0]), int(rows["cooldown_us"].iloc[0])
        last = int(rows["tick_us"].min()) - STEP_US if last is None else last
    closed = state.getCurrentWatermarkMs() * 1000 // STEP_US * STEP_US
    end = max([last, closed, *rows["tick_us"]])
    ticks = pd.DataFrame({"tick_us": np.arange(last + STEP_US, end + 1, STEP_US, dtype=np.int64)}).merge(
        rows[["tick_us", "demand", "latency", "desired"]].astype({"tick_us": np.int64}), "left", "tick_us")
    if len(ticks):
        ticks = ticks.assign(
            tick_id=ticks["tick_us"], key=key[0], desired=ticks["desired"].fillna(idle).astype(int), cooldown_us=cooldown,
            start_replicas=replicas, start_last_down_us=last_down, carry_silent=ticks["demand"].isna(),
            carry_demand=ticks["demand"].fillna(0.0).astype(float), carry_latency=ticks["latency"].fillna(0.0).astype(float))
        done = cap.replay_rows(ticks, replicas, ("demand", "latency", "silent"))
        downs = done.loc[done["action"] == "down", "tick_us"]
        replicas, last_down = int(done["replicas"].iloc[-1]), int(downs.max()) if len(downs) else last_down
        yield pd.DataFrame({
            "service": done["key"], "tick_at": pd.to_datetime(done["tick_us"], unit="us", utc=True),
            "demand": done["carry_demand"], "desired": done["desired"], "replicas": done["replicas"],
            "action": done["action"], "current_latency": done["carry_latency"], "silent": done["carry_silent"]})
    state.update((end, replicas, last_down, idle, cooldown))
    state.setTimeoutTimestamp((end + STEP_US) // 1000)


def open_decisions(sums: DataFrame, decided: DataFrame, policy: DataFrame) -> DataFrame:
    """Decide the windows that are still open, continuing each service after its stored decisions."""
    windows = with_policy(sliding_load(sums), policy)
    state = decided.groupBy("service").agg(
        F.max("tick_at").alias("last_tick"), F.max_by("replicas", "tick_at").alias("start_replicas"),
        F.max(F.when(F.col("action") == "down", F.col("tick_at"))).alias("start_last_down"))
    step = F.expr(f"INTERVAL {SLIDING_STEP_S} SECONDS")
    span = windows.groupBy("service", "idle", "cooldown_s").agg(
        F.min("window_end").alias("_first"), F.max("window_end").alias("_last")).join(state, "service", "left")
    start = F.coalesce(F.col("last_tick") + step, F.col("_first"))
    ticks = span.where(start <= F.col("_last")).withColumn("tick_at", F.explode(F.sequence(start, F.col("_last"), step)))
    rows = ticks.join(windows.select("service", F.col("window_end").alias("tick_at"), "demand", "latency", "desired"),
                      ["service", "tick_at"], "left").select(
        "service", "tick_at", F.unix_micros("tick_at").alias("tick_id"), "cooldown_s", F.coalesce("desired", "idle").alias("desired"),
        F.coalesce("start_replicas", F.lit(1)).alias("start_replicas"), "start_last_down", F.col("demand").isNull().alias("silent"),
        F.coalesce("demand", F.lit(0.0)).alias("demand"), F.coalesce("latency", F.lit(0.0)).alias("current_latency"))
    return cap.replay_cooldown(rows, "service", "tick_at", carry=("demand", "current_latency", "silent"))


def run_scaling(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Run the scaling stream to the end of its input and return all decisions.

    ``out/decisions`` keeps the decisions on closed windows for good. Windows that are still
    open are decided apart from them: the next run decides them again. Silent ticks after a
    service's last window don't count until another window follows.
    """
    policy = read_table(spark, tables_dir, "scaling_policy")
    points = identity_points(message_stream(spark, tables_dir), LOAD_SUMS)
    load = sliding_load(window_sums(points, LOAD_SUMS, SLIDING_SIZE_S, SLIDING_STEP_S))
    start_ingest(load, f"{out}/windows", f"{out}/window-checkpoint").awaitTermination()
    closed = spark.readStream.schema(load.schema).parquet(f"{out}/windows").withWatermark("window_end", "0 seconds")
    ticks = with_policy(closed, policy).select(
        "service", "window_end", F.unix_micros("window_end").alias("tick_us"), "demand", "latency", "desired", "idle",
        (F.col("cooldown_s").cast("long") * 1_000_000).alias("cooldown_us"))
    decided = ticks.groupBy("service").applyInPandasWithState(scale_service, DECISION, SCALER, "append", "EventTimeTimeout")
    start_ingest(decided, f"{out}/decisions", f"{out}/checkpoint").awaitTermination()
    rows = spark.read.schema(DECISION).parquet(f"{out}/decisions")
    still_open = open_windows(spark, f"{out}/window-checkpoint", LOAD_SUMS, SLIDING_SIZE_S, SLIDING_STEP_S)
    if still_open is not None:
        rows = rows.unionByName(stored(open_decisions(still_open, rows, policy).select(rows.columns), "open-decisions"))
    last = rows.where("not silent").groupBy("service").agg(F.max("tick_at").alias("_last"))
    return rows.join(last, "service").where(F.col("tick_at") <= F.col("_last")).drop("_last", "silent")


def stream_scaling(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replica decisions per service every 10 s from the sliding load, with checkpointed cooldown state."""
    out = out_dir or run_dir(spark, "stream-scaling")
    return run_scaling(spark, tables_dir, out).select("service", "tick_at", "demand", "desired", "replicas", "action")


LATEST = "service string, tick_at timestamp, demand double, current_latency double, replicas int"


def follow_decisions(spark: SparkSession, scaling_dir: str, out: str) -> DataFrame:
    """Read the decisions stored since the last call as a stream and return each service's latest one."""
    decisions = spark.readStream.schema(DECISION).parquet(f"{scaling_dir}/decisions").where("not silent")
    newest = F.max_by(F.struct("tick_at", "demand", "current_latency", "replicas"), F.col("tick_at"))
    latest = decisions.groupBy("service").agg(newest.alias("_l")).select("service", "_l.*")
    with stream_settings(spark):
        query = latest.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(
            lambda rows, batch: rows.write.mode("overwrite").parquet(f"{out}/status/batch={batch}")).trigger(availableNow=True).start()
    query.awaitTermination()
    batches = [int(name.removeprefix("batch=")) for name in names_in(spark, f"{out}/status")]
    if not batches:
        return spark.createDataFrame([], LATEST)
    return spark.read.schema(LATEST).parquet(f"{out}/status/batch={max(batches)}")


def stream_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None, scaling_dir: str | None = None) -> DataFrame:
    """Latest rate, latency, replicas and health status per service, from a stream of the stored decisions.

    ``scaling_dir`` is the output folder of a scaling stream. Without it, one is run here
    first, and its decisions on windows that are still open count too.
    """
    out = out_dir or run_dir(spark, "stream-status")
    if scaling_dir is None:
        decided = run_scaling(spark, tables_dir, f"{out}/scaling")
        rows = follow_decisions(spark, f"{out}/scaling", out)
        rows = rows.unionByName(decided.select(rows.columns))
        newest = F.max_by(F.struct("tick_at", "demand", "current_latency", "replicas"), F.col("tick_at"))
        rows = rows.groupBy("service").agg(newest.alias("_l")).select("service", "_l.*")
    else:
        rows = follow_decisions(spark, scaling_dir, out)
    rows = rows.join(read_table(spark, tables_dir, "scaling_policy"), "service")
    h = cap.health(F.col("demand"), F.col("replicas"), F.col("capacity_rps"), F.col("current_latency"))
    return rows.select(
        "service", "tick_at", F.col("demand").alias("current_rps"), "current_latency", "replicas",
        h["status"].alias("status"),
    )
