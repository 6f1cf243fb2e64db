"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which run() stores as
Parquet before the next stage reads it, so a lost executor never costs more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, mixing, quality_classifier, sharding, simhash
from tidewatch.llm.batches import free_name
from tidewatch.llm.jobs import GOOD_SCORE, SHARDS, table
from tidewatch.session import run_dir, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs, labels)
    score = free_name("_score", docs.columns)
    return quality_classifier.score(docs, model, score).where(F.col(score) >= GOOD_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = decontamination.contamination(docs, table(spark, tables_dir, "benchmark"))
    return found.where("not contaminated").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a mix at the sources' target weights takes, as often as it takes them."""
    return mixing.mixed_documents(mixing.mix(docs))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in shuffled shards, with their shard and their slot in it.

    Columns of the documents that are named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    path = run_dir(spark, "corpus-shards")
    sharding.write_shards(docs, path, SHARDS)
    return sharding.read_shards(spark, path, docs).select("doc.*", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
