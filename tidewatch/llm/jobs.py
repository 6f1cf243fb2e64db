"""Corpus jobs over stored tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads ``<tables_dir>/documents.parquet`` (or pages) whole and applies one operator
of this package with its production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (decontamination, mixing, quality_classifier, quality_rules, sharding, simhash, source_audit,
                           token_store, toxicity, url_filter)
from tidewatch.llm import repeated_passages as passages
from tidewatch.llm.labelled import held_out
from tidewatch.session import run_dir

SHARDS = 24
GOOD_SCORE, TOXIC_SCORE = 0.3, 0.5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and SimHash fingerprint of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts of every document and whether it reads like running text."""
    return quality_rules.quality_rules(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = quality_classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality_classifier.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at their target weights takes."""
    return mixing.mix(table(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc.doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL.

    The number in a URL's path is the id of the page's document; URLs of documents labelled
    toxic or of low quality are what the learned rules should block.
    """
    pages, labels = table(spark, tables_dir, "pages"), table(spark, tables_dir, "labels")
    named = pages.select("url", F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?([0-9]{1,18})", 1).alias("number"))
    bad = labels.groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    labelled = named.where("number <> ''").join(bad, F.col("number").cast("long") == bad.doc_id)
    return url_filter.judge_urls(pages.select("page_id", "url"), labelled.select("url", "blocked"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids to files and report where each lies, as read back.

    The tokenizer defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = run_dir(spark, "tokens")
    token_store.write_tokens(table(spark, tables_dir, "documents"), path,
                             tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_store.token_checksums(token_store.read_tokens(spark, path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shuffled shards and report each row's place, as read back.

    ``grown_shard`` is the shard it would have with one shard more.
    """
    docs, path = table(spark, tables_dir, "documents").select("doc_id", "text"), run_dir(spark, "shards")
    sharding.write_shards(docs, path, SHARDS)
    text = F.coalesce("doc.text", F.lit(""))
    return sharding.read_shards(spark, path, docs).select(
        "doc.doc_id", sharding.text_size("doc.text").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        sharding.shard_of("doc.doc_id", SHARDS + 1).alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = decontamination.contamination(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                          table(spark, tables_dir, "benchmark"))
    return found.select("doc.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of all documents differ in wording, per language, and each one's own terms."""
    return source_audit.source_divergence(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document's text an earlier document holds already, and a digest of the rest."""
    found = passages.without_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["length"])
    return found.select("doc.doc_id", (F.length("kept") + total).alias("n_bytes"), total.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
