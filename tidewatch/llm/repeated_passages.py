"""Remove passages that an earlier document holds already, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
smaller id. The work is shared out so that equal strings meet in one task:

1. Every string of ``length`` bytes is known by its anchor, the smallest hash of the short
   byte groups in it. Neighbouring strings mostly share their anchor; such a stretch is a
   piece. Anchors that only one document has are dropped here, and with them most of the text.
2. The other pieces meet by anchor. The suffixes of their joined text are sorted and its
   Burrows-Wheeler transform is taken. Intervals of suffixes with a common prefix are
   extended backward, breadth first: every level finds the places where neighbouring
   suffixes part one byte later. The search stops at ``length``; what hasn't parted by then
   repeats, and the smallest document id of each interval keeps the string.
3. The repeated spans go back to their documents, which are cut.

A task tells other tasks of an anchor or a piece once per slice of documents, however many
of the slice's documents hold it, so copies in thousands of documents don't pile up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tidewatch.llm.batches import add_columns, per_batch
from tidewatch.session import stored

LENGTH = 50
GROUP = 16
SLICE_BYTES = 4 << 20
#: Text per part of the exchanged anchors and pieces, and per suffix array.
PART_BYTES, LEAST_PARTS = 16 << 20, 64
SORTED_BYTES = 80_000
#: Below one open place in so many, only the intervals that began on the last level are looked at.
SPARSE = 16
#: What a part tells about a document: a row is a document's id with a hash of its text.
FOUND = "key long, row long, found binary"
PIECES = "part int, anchors binary, docs binary, which binary, places binary, texts binary"
NO_DOC = np.iinfo(np.int64).max
ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def _words(text: bytes, order: str = "<") -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray((max(0, len(text) - 7),), f"{order}u8", text, 0, (1,)).astype(np.uint64)


def pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The pieces of all texts: text number, first byte, number of strings and anchor."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    if len(joined) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    group = min(GROUP, length)
    eight = _words(joined)
    n = len(joined) - group + 1
    low = eight[:n] * ODD[0]
    low = (low ^ (low >> np.uint64(29))) * ODD[1] + eight[group - 8:group - 8 + n] * ODD[2]
    low = (low ^ (low >> np.uint64(32))) * ODD[1]
    width, done = length - group + 1, 1
    while 2 * done <= width:
        low, done = np.minimum(low[:-done], low[done:]), 2 * done
    if done < width:
        low = np.minimum(low[:done - width], low[width - done:])
    filled = np.flatnonzero(np.diff(ends, prepend=0))
    text = np.repeat(filled, np.diff(ends, prepend=0)[filled])[:len(low)]
    whole = np.arange(length, len(low) + length) <= ends[text]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    strings = np.diff(np.append(first, len(low)))
    kept = whole[first]
    first, strings = first[kept], strings[kept]
    strings = np.minimum(strings, ends[text[first]] - length + 1 - first)
    return text[first], first - (ends - [len(t) for t in texts])[text[first]], strings, low[first]


def _sorted(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, numbers of so many bits, and a mark on the first of each equal few.

    Key and place are sorted as one number if both fit, which is several times as fast.
    """
    places = len(keys).bit_length()
    if bits + places <= 64:
        both = np.sort((keys << np.uint64(places)) | np.arange(len(keys), dtype=np.uint64))
        order, keys = (both & np.uint64((1 << places) - 1)).astype(np.int64), both >> np.uint64(places)
    else:
        order = np.argsort(keys)
        keys = keys[order]
    return order, np.concatenate([[True], keys[1:] != keys[:-1]])


def common_strings(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``text`` sorted by what follows, and where a new string of ``length`` bytes begins there."""
    padded = text + bytes(2 * length + 8)
    size = len(text) + length
    bits = size.bit_length()
    known, joined = max(1, (64 - bits) // 8), max(2, (64 - bits) // bits)
    order, new = _sorted(_words(padded, ">")[:size] >> np.uint64(64 - 8 * known), 8 * known)
    while known < length:
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(new, dtype=np.uint64)
        several = rank
        for i in range(1, joined):
            step = min(i * known, length - known)
            several = several << np.uint64(bits)
            several[:-step] |= rank[step:]
        order, new = _sorted(several, joined * bits)
        known = min(joined * known, length)
    byte = np.frombuffer(padded, np.uint8)
    transform, starts = byte[order - 1], byte[order]
    # The k-th place that starts with a byte continues at the k-th place that this byte comes before.
    following = np.argsort(transform, kind="stable")
    following = following[order[following] > 0]
    last = int(np.flatnonzero(order == size - 1)[0])
    following = np.insert(following, last, last)
    parted = np.concatenate([[True], starts[1:] != starts[:-1]])
    together = np.flatnonzero(~parted)
    this, above = following[together], following[together - 1]
    fresh = np.flatnonzero(parted)
    for _ in range(1, length):
        if SPARSE * len(together) < size:
            apart = np.searchsorted(fresh, this, "right") > np.searchsorted(fresh, above, "right")
        else:
            interval = np.cumsum(parted, dtype=np.int32)
            apart = interval[this] != interval[above]
        fresh = together[apart]
        parted[fresh] = True
        together, this, above = together[~apart], this[~apart], above[~apart]
    return order, parted


def repeated_in_pieces(texts: list[bytes], docs: np.ndarray, length: int) -> list[np.ndarray]:
    """For each of the distinct ``texts``, whether each of its strings occurs in a text of a smaller document."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    order, parted = common_strings(joined, length)
    sizes = np.diff(ends, prepend=0)
    doc = np.full(len(order), NO_DOC)
    doc[:len(joined)] = np.repeat(docs, sizes)
    cut = np.repeat(ends, sizes) - np.arange(len(joined)) < length
    doc[:len(joined)][cut] = NO_DOC
    begins = np.flatnonzero(parted)
    lowest = np.empty(len(order), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(doc[order], begins), np.diff(np.append(begins, len(order))))
    again = lowest < doc
    return [again[end - size:end - length + 1] for end, size in zip(ends.tolist(), sizes.tolist())]


def _by_row(key: np.ndarray, row: np.ndarray, *values: np.ndarray) -> pa.Table:
    """One line per (key, row) with its values as the bytes of 64-bit numbers."""
    order = np.lexsort((row, key))
    key, row, table = key[order], row[order], np.stack([v[order] for v in values], axis=1)
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    found = [table[a:b].tobytes() for a, b in zip(first.tolist(), [*first[1:].tolist(), len(order)])]
    return pa.table({"key": key[first], "row": row[first], "found": pa.array(found, pa.binary())})


def _numbers(lists: pa.Array, columns: int = 1) -> np.ndarray:
    return np.frombuffer(b"".join(x for row in lists.to_pylist() for x in row or ()), np.int64).reshape(-1, columns)


def _numbered(text: np.ndarray, names: np.ndarray) -> tuple[bytes, bytes]:
    """The names of the texts in use and, for each entry of ``text``, which of them it means."""
    used = np.zeros(len(names), bool)
    used[text] = True
    return names[used].tobytes(), (np.cumsum(used, dtype=np.int32) - 1)[text].astype(np.int32).tobytes()


def _named(names: pa.ChunkedArray, which: pa.ChunkedArray, columns: int) -> np.ndarray:
    """The rows that _numbered has taken apart, of all lines of a group."""
    return np.concatenate([np.frombuffer(n, np.int64).reshape(-1, columns)[np.frombuffer(w, np.int32)]
                           for n, w in zip(names.to_pylist(), which.to_pylist())])


def _parts(part: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    for p, places in zip(found.tolist(), np.split(order, first[1:])):
        yield p, [v[places] for v in values]


def _rows(rows: list[tuple], names: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names.split())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
                                      names.split())


def shared_anchors(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """The anchors that at least two documents have, for each document that has them.

    Rows of parts from ``parts`` on hold anchors that a slice has found to be shared by itself.
    """
    def tell(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch.column("key").to_numpy()
        text, _, _, anchor = pieces(batch.column("text").to_pylist(), length)
        order = np.lexsort((keys[text], anchor))
        anchor, text = anchor[order], text[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (keys[text[1:]] != keys[text[:-1]])
        anchor, text = anchor[new], text[new]
        _, first, size = np.unique(anchor, return_index=True, return_counts=True)
        rows = [(p, a.tobytes(), *_numbered(t, keys)) for p, (a, t) in
                _parts((anchor[first] % np.uint64(parts)).astype(int), anchor[first], text[first])]
        shared = np.repeat(size > 1, size)
        if shared.any():
            rows.append((parts + int(keys[0]) % parts, anchor[shared].tobytes(), *_numbered(text[shared], keys)))
        return _rows(rows, "part anchors docs which")

    def meet(group: pa.Table) -> pa.Table:
        anchor = np.frombuffer(b"".join(group["anchors"].to_pylist()), np.uint64)
        doc = _named(group["docs"], group["which"], 1)[:, 0]
        if group["part"][0].as_py() < parts:
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            _, first, size = np.unique(anchor, return_index=True, return_counts=True)
            several = np.repeat(doc[first] < doc[first + size - 1], size)
            anchor, doc = anchor[several], doc[several]
        return _by_row(doc, np.zeros_like(doc), anchor.view(np.int64))

    asked = docs.mapInArrow(per_batch(tell, most_bytes=SLICE_BYTES), "part int, anchors binary, docs binary, which binary")
    return asked.groupBy("part").applyInArrow(meet, FOUND)


def repeated_spans(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Spans of strings that a smaller document has too, as pairs of first byte and length.

    ``docs`` has key, row, text and found, the document's shared anchors.
    """
    def tell(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.take(pa.array(np.argsort(batch.column("key").to_numpy(), kind="stable")))
        keys, row, texts = batch.column("key").to_numpy(), batch.column("row").to_numpy(), batch.column("text").to_pylist()
        text, start, strings, anchor = pieces(texts, length)
        shared = np.isin(anchor, _numbers(batch.column("found"))[:, 0].view(np.uint64))
        text, start, strings, anchor = text[shared], start[shared], strings[shared], anchor[shared]
        own = [texts[t][s:s + k] for t, s, k in zip(text.tolist(), start.tolist(), (strings + length - 1).tolist())]
        holder: dict[bytes, int] = {}
        doc = keys[text]
        lowest = np.fromiter((holder.setdefault(p, d) for p, d in zip(own, doc.tolist())), np.int64, len(own))
        places, asks = np.stack([start, strings + length - 1], axis=1).astype(np.int32), lowest == doc
        rows, names = [], np.stack([keys, row], axis=1)
        for p, (at, ) in _parts((anchor[asks] % np.uint64(parts)).astype(int), np.flatnonzero(asks)):
            rows.append((p, anchor[at].tobytes(), *_numbered(text[at], names), places[at].tobytes(),
                         b"".join([own[i] for i in at.tolist()])))
        if not asks.all():
            rows.append((parts + int(keys[0]) % parts, b"", *_numbered(text[~asks], names),
                         places[~asks].tobytes(), b""))
        return _rows(rows, "part anchors docs which places texts")

    def meet(group: pa.Table) -> pa.Table:
        spans = np.frombuffer(b"".join(group["places"].to_pylist()), np.int32).reshape(-1, 2).astype(np.int64)
        places = np.concatenate([_named(group["docs"], group["which"], 2), spans], axis=1)
        if group["part"][0].as_py() >= parts:
            return _by_row(*places.T)
        anchor = np.frombuffer(b"".join(group["anchors"].to_pylist()), np.uint64)
        joined, ends = b"".join(group["texts"].to_pylist()), np.cumsum(places[:, 3])
        bins = 1 + len(joined) // SORTED_BYTES
        spans = [np.zeros((0, 4), np.int64)]
        for _, (at, ) in _parts((anchor // np.uint64(parts) % np.uint64(bins)).astype(int), np.arange(len(anchor))):
            number: dict[bytes, int] = {}
            which = np.array([number.setdefault(joined[e - s:e], len(number)) for e, s in
                              zip(ends[at].tolist(), places[at, 3].tolist())])
            lowest = np.full(len(number), NO_DOC)
            np.minimum.at(lowest, which, places[at, 0])
            again = repeated_in_pieces(list(number), lowest, length)
            copies = places[at, 0] > lowest[which]
            spans.append(places[at[copies]])
            for i in np.flatnonzero(~copies & np.array([a.any() for a in again])[which]).tolist():
                doc, row, start, _ = places[at[i]].tolist()
                edges = np.flatnonzero(np.diff(again[which[i]].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                spans.append(np.stack([np.full(len(edges), doc), np.full(len(edges), row), start + edges[:, 0],
                                       edges[:, 1] - edges[:, 0] + length - 1], axis=1))
        return _by_row(*np.concatenate(spans).T)

    return docs.mapInArrow(per_batch(tell, most_bytes=SLICE_BYTES), PIECES).groupBy("part").applyInArrow(meet, FOUND)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes that a document with a smaller id repeats.

    Returns the original row as the struct ``doc``, then removed (start and length of every
    removed run of bytes) and kept, the other bytes of the UTF-8 text in a row. Strings are
    compared on the whole input, not on what is left, and never reach across documents. Null
    and short texts stay as they are (null: no bytes). A null id counts as the smallest; rows
    that share an id don't remove each other's text. ``length`` is at least 16.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    text = F.coalesce("text", F.lit("")).cast("binary")
    row = F.xxhash64(text)
    plain = docs.select(key.alias("key"), row.alias("row"), text.alias("text"))
    size = plain.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, 1 + size // PART_BYTES)
    gathered = F.collect_list("found").alias("found")
    anchors = stored(shared_anchors(plain, length, parts), "shared-anchors").groupBy("key").agg(gathered)
    spans = stored(repeated_spans(plain.join(anchors, "key"), length, parts), "repeated-spans").groupBy("key", "row").agg(gathered)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, kept = [], []
        for old, found in zip(batch.column("doc").field("text").cast(pa.binary()).to_pylist(), batch.column("found")):
            old, found = old or b"", _numbers(pa.array([found.as_py()]), 2)
            gone = np.zeros(len(old) + 1, np.int32)
            np.add.at(gone, found[:, 0], 1)
            np.add.at(gone, found.sum(axis=1), -1)
            edges = np.flatnonzero(np.diff(np.cumsum(gone) > 0, prepend=False)).reshape(-1, 2).tolist()
            removed.append([{"start": a, "length": b - a} for a, b in edges])
            kept.append(b"".join([old[a:b] for a, b in zip([0, *[b for _, b in edges]], [*[a for a, _ in edges], len(old)])]))
        return add_columns(batch, ("key", "row", "found"), removed=pa.array(removed, pa.list_(pa.struct(
            [("start", pa.int64()), ("length", pa.int64())]))), kept=pa.array(kept, pa.binary()))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), key.alias("key"), row.alias("row"))
    span = StructType([StructField("start", LongType()), StructField("length", LongType())])
    return rows.join(spans, ["key", "row"], "left").mapInArrow(per_batch(cut, "doc"), StructType(
        [rows.schema["doc"], StructField("removed", ArrayType(span)), StructField("kept", BinaryType())]))
