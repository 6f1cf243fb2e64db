"""Live request messages and metric-store exports as typed metric points.

The normalization is a pure projection (``from_json`` plus column expressions), so
the same code serves the batch jobs and the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import live_endpoint, live_method
from tidewatch.functions.frames import settle

PAYLOAD_SCHEMA = (
    "struct<host string, request string, status string, bytes string, timestamp string, "
    "latency string, active_requests string>"
)

# A decimal number with optional exponent, surrounding white space allowed.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

POINT_TAGS = ["endpoint", "method", "status", "host"]
POINT_FIELDS = ["latency", "count", "bytes"]
IDENTITY = ["service", "time", *POINT_TAGS]


def _number(text: Column, to: str) -> Column:
    """The number a text holds; NULL for other texts and for numbers beyond the type's range."""
    value = F.when(text.rlike(NUMBER), F.trim(text).try_cast(to))
    return F.when(F.abs(value) < F.lit(float("inf")), value) if to == "double" else value


def payload_object(payload: Column) -> Column:
    """The payload parsed with PAYLOAD_SCHEMA, or NULL unless it is exactly one JSON object.

    It is read as the first element of an array that ends with a mark made from the payload
    itself. If text follows the object, the array ends early or has more elements.
    """
    mark = F.xxhash64(payload).cast("string")
    text = F.concat(F.lit("["), payload, F.lit(',{"host":"'), mark, F.lit('"}]'))
    items = F.from_json(text, f"array<{PAYLOAD_SCHEMA}>", {"allowSingleQuotes": "false"})
    alone = (F.size(items) == 2) & (F.get(items, 1)["host"] == mark)
    return F.when(payload.rlike(r"^[ \t\r\n]*\{") & alone, F.get(items, 0))


def normalize_columns(m: Column, received_at: Column) -> dict[str, Column]:
    """Typed point fields of one message, plus ``decoded`` (false if it can't be read).

    Messages without a readable latency or time are to be dropped too. ``m`` is the payload
    as :func:`payload_object` gives it.
    """
    lat_raw = m["latency"]
    latency = F.when(lat_raw.isNull(), F.lit(0.0)).otherwise(_number(lat_raw, "double"))
    by_raw = m["bytes"]
    bytes_ = F.coalesce(_number(by_raw, "double").try_cast("bigint"), F.lit(0).cast("bigint"))
    ts_raw = m["timestamp"]
    micros = F.round(_number(ts_raw, "decimal(38,12)") * F.lit(1_000_000), 0).try_cast("bigint")
    time = F.when(ts_raw.isNull() | (ts_raw == ""), received_at).otherwise(F.timestamp_micros(micros))
    request = F.coalesce(m["request"], F.lit(""))
    return {
        "time": time,
        "endpoint": live_endpoint(request),
        "method": live_method(request),
        "status": F.coalesce(m["status"], F.lit("200")),
        "host": F.coalesce(m["host"], F.lit("unknown_host")),
        "latency": latency,
        "count": F.lit(1).cast("bigint"),
        "bytes": bytes_,
        "decoded": m.isNotNull(),
    }


def normalize(events: DataFrame, fields: list[str] = POINT_FIELDS) -> DataFrame:
    """Typed metric points of the decodable messages, one per message (entry_id), with the named fields."""
    parsed = events.select(
        "entry_id", "service", "received_at",
        payload_object(F.col("payload")).alias("_m"),
    )
    cols = normalize_columns(F.col("_m"), F.col("received_at"))
    needed = ["time", *POINT_TAGS, "latency", *[f for f in fields if f != "latency"], "decoded"]
    out = settle(parsed.select("entry_id", "service", *[cols[n].alias(n) for n in needed]))
    return out.where("decoded AND latency IS NOT NULL AND time IS NOT NULL").select("entry_id", *IDENTITY, *fields)


def unique_messages(events: DataFrame) -> DataFrame:
    """One row per entry_id (rows of one entry_id are delivery copies)."""
    return events.dropDuplicates(["entry_id"])


def upsert(points: DataFrame) -> DataFrame:
    """One point per identity (service, time, tags), fields from the highest entry_id.

    Partial aggregation with ``max_by`` runs before the shuffle, so replays and
    re-sent messages collapse map-side.
    """
    return points.groupBy(*IDENTITY).agg(*[F.max_by(f, "entry_id").alias(f) for f in POINT_FIELDS])


def pivot_fields(fields: DataFrame) -> DataFrame:
    """Long field/value export -> one row per point with latency, count and bytes columns.

    Rows equal in point and field are copies, so one aggregation with a conditional
    ``max`` per field both removes the copies and pivots.
    """
    key = ["bucket", "time", "endpoint", "method", "status", "host"]
    f = fields.where(F.col("measurement") == "api_requests")
    return f.groupBy(*key).agg(
        *[F.max(F.when(F.col("field") == name, F.col("value"))).alias(name) for name in POINT_FIELDS]
    )
