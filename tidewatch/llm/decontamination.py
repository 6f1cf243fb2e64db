"""Find benchmark passages in documents with the Wu-Manber multi-pattern search over words.

Every window of 13 consecutive benchmark words is a pattern; a shorter item is one pattern
of its own length. For the last two words under the search window a shift table tells how
far the window may move without missing a pattern, usually by its whole length. Where the
shift is zero, the patterns that end in these two words are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, per_batch
from tidewatch.session import stored

WINDOW = 13
#: Benchmark text searched in one pass over the documents; more text takes more passes.
PASS_BYTES = 2 << 20

#: ASCII letters (in lower case), ASCII digits and every byte beyond ASCII belong to words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Patterns:
    """Shift tables and suffix buckets of one set of benchmark items, by pattern length."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW) -> None:
        found: dict[int, dict[tuple[bytes, ...], set[str | None]]] = {}
        for item, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                found.setdefault(length, {}).setdefault(tuple(words[i:i + length]), set()).add(item)
        self.tables = []
        for length, patterns in sorted(found.items()):
            shift: dict[tuple[bytes, ...], int] = {}
            ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str | None]]] = {}
            block = min(2, length)
            for words, names in patterns.items():
                for end in range(block, length + 1):
                    key = words[end - block:end]
                    shift[key] = min(length - end, shift.get(key, length))
                ending.setdefault(words[length - block:], {})[words] = names
            self.tables.append((length, block, shift, ending))

    def search(self, words: list[bytes]) -> tuple[set[int], set[str | None]]:
        """Positions of ``words`` inside occurrences of a pattern, and the items they come from."""
        hit: set[int] = set()
        items: set[str | None] = set()
        for length, block, shift, ending in self.tables:
            at, stop, far = length, len(words), length - block + 1
            while at <= stop:
                key = tuple(words[at - block:at])
                step = shift.get(key, far)
                if step:
                    at += step
                    continue
                names = ending[key].get(tuple(words[at - length:at]))
                if names:
                    hit.update(range(at - length, at))
                    items |= names
                at += 1
        return hit, items


def _search_pass(docs: DataFrame, patterns: Patterns) -> DataFrame:
    """Add what one set of items hits to the columns n_words, hits and items."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, hits, names = [], [], []
        for text, old_hits, old_names in zip(*(batch.column(c).to_pylist() for c in ("_text", "hits", "items"))):
            words = words_of(text)
            hit, found = shared.value.search(words)
            counts.append(len(words))
            hits.append(sorted(hit | set(old_hits)) if hit else old_hits)
            names.append(sorted({n for n in found if n is not None} | set(old_names)) if found else old_names)
        return add_columns(batch, ("n_words", "hits", "items"), n_words=pa.array(counts, pa.int64()),
                           hits=pa.array(hits, pa.list_(pa.int32())), items=pa.array(names, pa.list_(pa.string())))

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields
            if f.name not in ("n_words", "hits", "items")]
    return docs.mapInArrow(per_batch(run, "_text"),
                           ", ".join([*kept, "n_words long", "hits array<int>", "items array<string>"]))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages it holds.

    Returns the original row as the struct ``doc``, then n_words, hits (positions of words
    inside an occurrence, from 0), items (ids of the items that occur, as sorted strings)
    and contaminated: at least one hit and at least a twentieth of all words. ``benchmark``
    has item_id and text. Null and empty texts have no words and are clean; a nameless item
    marks words but isn't listed. The benchmark is searched in sets of about ``pass_bytes``,
    each broadcast alone, with a stored table between the passes.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"),
                             F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("pass"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       F.col("text").cast("binary").alias("_text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for i in range(passes):
        part = [(r[0], None if r[1] is None else bytes(r[1])) for r in items.where(F.col("pass") == i).collect()]
        rows = _search_pass(rows if i == 0 else stored(rows, "decontamination"), Patterns(part, window))
    hit = F.size("hits")
    return rows.drop("_text").withColumn("contaminated", (hit > 0) & (20 * hit >= F.col("n_words")))
