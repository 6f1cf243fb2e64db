"""Labelled training documents: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model may learn from; also for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` documents with their label, as (doc_id, text, label).

    ``labels`` has doc_id and label (0 or 1). Ids whose labels contradict each other and
    rows with nulls are left out, as are held-out ids. The smallest hashes of the ids make
    the sample, so it is the same in every run; of documents that share an id one is used.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
              .where("label = most").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(usable, "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
