"""Near-duplicate detection with SimHash fingerprints and pigeonring candidate search.

Two 64-bit fingerprints within 3 bits of each other are cut into four segments that lie on
a ring. Spread over four segments, three differing bits leave at least one segment from
which every chain of 1, 2, 3 and 4 consecutive segments differs in at most 0, 1, 2 and 3
bits: its proportional share of the budget. Candidates must therefore agree on one whole
segment and all but one bit of the next, so also on three quarters of that one, which a join
on 28 bits finds; the chains prune what is left before the full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, free_name, per_batch
from tidewatch.llm.components import components
from tidewatch.session import stored

SEGMENTS = 4
SEGMENT_BITS = 16
QUARTERS = 4
MAX_DISTANCE = 3


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is set
    if it is set in more than half of the shingles' XXH64 values (seed 42). A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - words_per_shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(n, 64)
    head = n - n % 255
    ones = np.add.reduce(bits[head:], axis=0, dtype=np.uint8).astype(np.int64)
    if head:
        ones += np.add.reduce(bits[:head].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with the column ``text`` (binary) replaced by ``fingerprint`` (long, two's complement)."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(t, words_per_shingle) for t in batch.column("text").to_pylist()]
        return add_columns(batch, ("text",), fingerprint=pa.array(np.array(values, np.uint64).view(np.int64)))

    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["fingerprint long"])
    return docs.mapInArrow(per_batch(run), schema)


def _segment(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _with_keys(fingerprints: DataFrame, name: str) -> DataFrame:
    """Each fingerprint, as column ``name``, with its 16 search keys in the column ``key``.

    From the top, a key holds the segment that a chain starts with, by number, the quarter of the
    next segment that it leaves out, and both segments' bits, those of the quarter cleared.
    """
    value, width = F.col("fingerprint"), SEGMENT_BITS // QUARTERS
    keys = []
    for start in range(SEGMENTS):
        whole = F.shiftleft(_segment(value, start), SEGMENT_BITS)
        for quarter in range(QUARTERS):
            rest = ((1 << SEGMENT_BITS) - 1) ^ ((1 << width) - 1 << quarter * width)
            keys.append(whole + _segment(value, start + 1).bitwiseAND(rest)
                        + F.lit(start * QUARTERS + quarter << 2 * SEGMENT_BITS))
    return fingerprints.select(F.explode(F.array(*keys)).alias("key"), value.alias(name))


def near_pairs(fingerprints: DataFrame) -> DataFrame:
    """All pairs (a < b) of different fingerprints that differ in 1 to 3 bits.

    ``fingerprints`` has one long column ``fingerprint`` without repeats. Both sides of the join
    have the same keys, so one shuffle serves both. It is a merge join whatever the size of the
    table: Spark doesn't count the 16 search keys of each fingerprint when it judges whether a
    side is small enough to be sent to every executor.
    """
    number, differ = F.shiftright("key", 2 * SEGMENT_BITS), F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in range(SEGMENTS * QUARTERS):
        second, third = (F.bit_count(_segment(differ, i // QUARTERS + n)) for n in (1, 2))
        # Equal next segments agree whichever quarter is left out; they count for the first.
        within = second.between(0 if i % QUARTERS == 0 else 1, 1) & (second + third <= 2)
        chain = F.when(number == i, within).otherwise(chain)
    near = _with_keys(fingerprints, "a").join(_with_keys(fingerprints, "b").hint("merge"), "key")
    return near.where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= MAX_DISTANCE) & chain).select("a", "b").distinct()


def duplicate_groups(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Every document's doc_id, text_hash, fingerprint (long), root and component_id.

    Documents of one near-duplicate group share the ``root``, a fingerprint of the group.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    table = stored(add_fingerprints(rows, words_per_shingle), "fingerprints")
    unique = stored(table.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "unique-fingerprints")
    roots = components(near_pairs(unique.select("fingerprint")))
    grouped = (unique.join(roots, unique.fingerprint == roots.node, "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return table.join(grouped.drop("first_id").join(names, "root"), "fingerprint")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with its near-duplicate group.

    Returns doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id that
    can be reached over links of at most 3 differing bits, the document's own included.
    Null and empty texts have fingerprint zero and are linked like any other. A null doc_id
    never names a group unless no member has an id; repeated ids keep their rows.
    """
    return duplicate_groups(docs, words_per_shingle).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all columns of ``docs``.

    It is the one with the smallest doc_id (null last), then with the smallest text hash; of
    equal rows one stays.
    """
    kept = duplicate_groups(docs, words_per_shingle).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first"))
    own, text = free_name("_id", docs.columns), free_name("_hash", docs.columns)
    keys = kept.select(F.coalesce("first.doc_id", F.lit(-1)).alias(own), F.col("first.text_hash").alias(text))
    return (docs.withColumns({own: F.coalesce("doc_id", F.lit(-1)), text: F.xxhash64("text")})
            .join(keys, [own, text], "left_semi").dropDuplicates([own, text]).drop(own, text))
