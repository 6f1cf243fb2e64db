"""Shuffle documents into shards in two passes, with memory-sized buckets in between.

The first pass scatters the rows: a hash of the document's id and the number of shards name
its shard, a seeded hash one of the shard's buckets. The second pass reads one bucket at a
time, shuffles it in memory (Fisher-Yates) and writes it. A shard is the sequence of its
buckets, so its rows end up in random order although no task ever held more than a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.session import stored

BUCKET_BYTES = 24 << 20


def shard_of(doc_id: str, shards: int) -> Column:
    """The shard whose hash with the id is highest: one more shard only takes rows into itself."""
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                                   lambda s: F.struct(F.xxhash64(F.col(doc_id), s).alias("rank"), s.alias("shard"))))
    return best["shard"]


def text_size(text: str) -> Column:
    """Stored size of a row: the text's UTF-8 bytes, none for null, plus 8 for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int = 24, seed: int = 42,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` (doc_id, text and any more columns) as shuffled shards under ``path``.

    Each row is stored as the struct ``doc`` with its bucket and its place there, in the
    folder of its shard. Rows that share an id share the shard, whatever their number, and
    spread over its buckets. Null ids share one shard. ``docs`` should be a stored table:
    a row's bucket depends on its position in it, so the same files give the same order.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")).withColumn(
        "shard", shard_of("doc.doc_id", shards))
    sizes = rows.groupBy("shard").agg(F.sum(text_size("doc.text")).alias("bytes")).collect()
    buckets = {r["shard"]: -(-r["bytes"] // bucket_bytes) for r in sizes}
    in_shard = F.element_at(F.array(*[F.lit(buckets.get(s, 1)) for s in range(shards)]), F.col("shard") + 1)
    scattered = (rows.withColumn("order", F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)))
                 .withColumn("bucket", F.pmod(F.shiftright("order", 20), in_shard)))
    filled = (scattered.repartition(max(1, sum(buckets.values())), "shard", "bucket")
              .groupBy("shard", "bucket").agg(F.sort_array(F.collect_list(F.struct("order", "doc"))).alias("rows"))
              .sortWithinPartitions("shard", "bucket"))
    (filled.select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
     .select("shard", "bucket", "place", F.col("row.doc").alias("doc"))
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The written rows with their shard and their slot, counted from 0 in each shard.

    ``docs`` is the table that was written; it gives the columns of ``doc``. The buckets'
    starts, one row per bucket, are stored so that Spark knows their size when it joins them.
    """
    doc = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")).schema["doc"].dataType
    rows = spark.read.schema(f"bucket long, place int, doc {doc.simpleString()}, shard int").parquet(path)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(rows.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
                    .withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows"), "shard-starts")
    return rows.join(starts, ["shard", "bucket"]).select(
        "doc", "shard", (F.col("start") + F.col("place")).alias("slot"))
