"""Mix sources to target weights: how many words of every document a training mix takes.

Every document gets a random key from a hash. Within its source the keys give the order in
which documents are taken: coarse ranges of the key split a source into many small sorts,
and running totals of the range sizes tell each sort where it starts. A source is taken
whole as often as its budget allows, then up to the exact word where the budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import stored

SPACE = r"\x20\x09-\x0D"
RANGE_BITS = 12


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def named(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target size of every source.

    ``sources`` has one row per source: source, source_size. In code-point order (null
    last) the sources get ``weights`` in turn and divide ``share`` times all sizes by them.
    No target exceeds ``most`` times its source; what is cut off goes to the other sources
    by weight until none is above. That is one common level: a source gets the smaller of
    its limit and its weight times the level. Sources in order of limit per weight show
    where the level lies. There is one row per source, so these windows stay small.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
            .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = (rows.withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / left)
            .withColumn("rank", F.row_number().over(by_limit)))
    free = F.when(F.col("limit") > F.col("weight") * F.col("level"), F.struct("rank", "level"))
    level = F.min(free).over(everything)["level"]
    return rows.select("source", "source_size",
                       F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit"))).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 42) -> DataFrame:
    """Every row of ``docs`` (text, source and any more columns) with the words a mix takes.

    Returns the original row as the struct ``doc``, then size, source_size, target and
    taken. The taken words of a source add up to its target, rounded to a whole word; a
    document is taken at most ceil(``most``) times. The order depends on the rows' doc_id,
    text and ``seed`` only, so reruns agree; equal rows may share what they take in any
    way. A null source is a source; texts without words take nothing.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 1)
    rows = (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
            .select("doc", named(F.col("doc.source")).alias("from"), word_count("doc.text").alias("size"), key.alias("key"))
            .withColumn("range", F.shiftright("key", 63 - RANGE_BITS)))
    ranges = stored(rows.groupBy("from", "range").agg(F.first("doc.source").alias("source"),
                                                      F.sum("size").alias("range_size")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumn("from", named(F.col("source"))).drop("source")
    earlier = Window.partitionBy("from").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = ranges.select("from", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start")).join(
        targets, "from")
    inside = Window.partitionBy("from", "range").orderBy("key", "doc.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(plan, ["from", "range"])
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("start") - F.col("inside")
    taken = whole * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return placed.select("doc", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, in the columns they came with.

    A document appears once for each time it is taken whole; where a source's budget ends
    inside a document, its text is cut after the last word that fits. Documents of which
    nothing is taken are left out. A column n_chars follows the text.
    """
    fields = mixed.schema["doc"].dataType.names
    words = F.regexp_extract_all("doc.text", F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    cut = F.when(rest > 0, F.array(F.array_join(F.slice(words, 1, F.greatest(rest, F.lit(1))), "")))
    texts = F.concat(F.array_repeat("doc.text", copies), F.coalesce(cut, F.array().cast("array<string>")))
    rows = mixed.where("taken > 0").select("doc", F.explode(texts).alias("taken_text"))
    changed = {"text": F.col("taken_text"), "n_chars": F.length("taken_text").cast("long")}
    return rows.select(*[changed.get(n, F.col("doc")[n]).alias(n) for n in fields])
