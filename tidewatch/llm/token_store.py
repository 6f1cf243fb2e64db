"""Token ids of documents in Parquet files that allow selective reads.

Each file holds documents in ascending doc_id order with their ids as a list column. Ids
are dictionary-encoded (delta-encoded where a dictionary doesn't pay), row groups are kept
small and pages carry an index, so a reader that asks for some documents, or for lengths
only, skips the rest.
"""

from __future__ import annotations

import functools
import string
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.batches import per_batch
from tidewatch.session import stored

END_ID = 1
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
CACHED_WORDS = 500_000
LETTERS = string.ascii_letters
#: ASCII marks that may follow a word; the apostrophe belongs to some endings.
MARKS = string.punctuation.replace("'", "")
#: The kind of each byte.
SMALL, CAPITAL, MARK = 1, 2, 3
KIND = np.zeros(256, np.uint8)
for _kind, _chars in ((SMALL, string.ascii_lowercase), (CAPITAL, string.ascii_uppercase), (MARK, MARKS)):
    KIND[list(_chars.encode())] = _kind
BATCH_BYTES = 2 << 20
SCHEMA = "part int, doc_id long, n_tokens long, before long, ids array<int>"


class WordEncoder:
    """Encodes texts with a tokenizer that never merges across white space, each word once.

    The ids of a text are then the ids of its words: the tokenizer encodes a word when it
    first turns up, and its ids are copied afterwards. If the tokenizer ignores case and
    keeps marks apart from letters, which a probe tells, "Word," is read as "word" and ",".
    Texts that may hold a special token's string are encoded whole.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self.tokenizer, self.end_id = Tokenizer.from_file(tokenizer_path), end_id
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Small letters can't turn a text into a special token's string that parting cuts.
        self.parted = self._encoded("Letters?!") == self._letters("letters") + self._encoded("?!") and all(
            any(x in LETTERS and y in MARKS for x, y in zip(s, s[1:])) for s in self.special)
        self._forget()

    def _encoded(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """The ids of a word of small ASCII letters, which no normalization changes."""
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _forget(self) -> None:
        """Start with one known word, the line feed that stands for the end of a text."""
        self.place: dict[str, int] = {"\n ": 0}
        self.ids, self.ends = np.full(1 << 20, self.end_id, dtype=np.int32), np.arange(2)

    def _words(self, line: str) -> pa.DictionaryArray:
        """The words of a line, each with the space that ends it."""
        text = np.frombuffer(line.encode(), np.uint8)
        if self.parted:
            # A letter before a byte above 127 may be composed with a following accent.
            capital = KIND[text] == CAPITAL
            capital[:-1] &= text[1:] < 128
            text = text + (capital.view(np.uint8) << 5)
            kind = KIND[text]
            text = np.insert(text, np.flatnonzero((kind[:-1] == SMALL) & (kind[1:] == MARK)) + 1, ord(" "))
        offsets = np.concatenate([[0], np.flatnonzero(text == ord(" ")) + 1]).astype(np.int32)
        return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text)).dictionary_encode()

    def _learn(self, words: list[str]) -> None:
        found = [self._letters(w[:-1]) if self.parted and w.isascii() and w[:-1].isalpha() else self._encoded(w[:-1])
                 for w in words]
        ids, first = np.fromiter(chain.from_iterable(found), np.int32), int(self.ends[-1])
        while first + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, self.ids])
        self.ids[first:first + len(ids)] = ids
        self.place.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ends = np.concatenate([self.ends, first + np.cumsum([len(x) for x in found], dtype=np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with its end id, and where each text ends."""
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        plain = ["" if i in whole else t.replace("\n", " ") for i, t in enumerate(texts)]
        words = self._words(" \n ".join([*plain, ""]))
        if len(self.place) > CACHED_WORDS:
            self._forget()
        distinct = words.dictionary.to_pylist()
        self._learn([w for w in distinct if w not in self.place])
        at = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        starts = self.ends[at]
        sizes = self.ends[at + 1] - starts
        stops = sizes.cumsum()
        ids = self.ids[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(at) else 0)]
        ends = stops[at == 0]
        for i in sorted(whole):
            own = self._encoded(texts[i])
            ids = np.insert(ids, ends[i] - 1, own)
            ends[i:] += len(own)
        return ids, ends


@functools.cache
def word_encoder(tokenizer_path: str, end_id: int) -> WordEncoder:
    """One encoder per process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_path, end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` and write the token files.

    Null texts count as empty ones. Rows with a null doc_id come first; rows that share an
    id are kept, ordered by a hash of their text. Range partitions give the files' order.
    """
    def run(batches):
        encoder, before, part = word_encoder(tokenizer_path, end_id), 0, TaskContext.get().partitionId()

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal before
            ids, ends = encoder.encode(batch.column("text").to_pylist())
            lengths = np.diff(ends, prepend=0)
            starts = before + ends - lengths
            before += int(ends[-1])
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), part, np.int32)), batch.column("doc_id"), pa.array(lengths),
                 pa.array(starts), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                ["part", "doc_id", "n_tokens", "before", "ids"])

        yield from per_batch(encode, most_bytes=BATCH_BYTES)(batches)

    text = F.coalesce("text", F.lit(""))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(run, SCHEMA)
     .write.option("parquet.enable.dictionary", "true").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens and ids.

    Select only the columns needed: without ``ids`` no token page is read. The start of
    each file is the sum of the files before it. These sums, one row per file, are stored so
    that Spark knows their size and needn't move the ids to join them.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first")), "token-starts")
    return rows.join(starts, "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids as little-endian 32-bit integers."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("ids")
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return pa.RecordBatch.from_arrays([batch.column(n) for n in ("doc_id", "start", "n_tokens")]
                                          + [pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        per_batch(run, "ids"), "doc_id long, start long, n_tokens long, ids_crc32 long")
