"""Declared schemas of the stored tables and readers for them.

Every table is one Parquet dataset named ``<tables_dir>/<name>.parquet``. Readers
return lazy DataFrames, so filters and column selections applied later are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LOG = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("request", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("site", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

REQUEST_EVENTS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

METRIC_FIELDS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

CONTROLLER_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("deployment", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("tick_at", T.TimestampType()),
    T.StructField("window_rps", T.DoubleType()),
    T.StructField("mean_latency_ms", T.DoubleType()),
    T.StructField("replicas_running", T.IntegerType()),
])

OUTAGE_WINDOWS = T.StructType([
    T.StructField("outage_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("starts_at", T.TimestampType()),
    T.StructField("ends_at", T.TimestampType()),
    T.StructField("log_offset", T.StringType()),
    T.StructField("note", T.StringType()),
])

SCALING_POLICY = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("capacity_rps", T.DoubleType()),
    T.StructField("scale_buffer", T.DoubleType()),
    T.StructField("deviation_tolerance", T.DoubleType()),
    T.StructField("min_replicas", T.IntegerType()),
    T.StructField("max_replicas", T.IntegerType()),
    T.StructField("cooldown_s", T.IntegerType()),
    T.StructField("slo_p95_ms", T.DoubleType()),
    T.StructField("decision_period_s", T.IntegerType()),
    T.StructField("window_s", T.IntegerType()),
])

SCHEMAS = {
    "access_log": ACCESS_LOG,
    "log_lines": LOG_LINES,
    "request_events": REQUEST_EVENTS,
    "metric_fields": METRIC_FIELDS,
    "controller_ticks": CONTROLLER_TICKS,
    "outage_windows": OUTAGE_WINDOWS,
    "scaling_policy": SCALING_POLICY,
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry its declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table as it is (schema from the Parquet footer)."""
    return spark.read.parquet(table_path(tables_dir, name))


def _simple(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_checked(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table and refuse it unless its columns and types are the declared ones.

    Only the footer schema is inspected, so the check costs no data scan.
    """
    df = read_table(spark, tables_dir, name)
    declared = SCHEMAS[name]
    if _simple(df.schema) != _simple(declared):
        raise SchemaMismatch(
            f"table {name!r} has schema {_simple(df.schema)}, declared {_simple(declared)}"
        )
    return df
