"""Find and collapse runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with the smallest period q (words q apart are identical) that is
at least ``max(12, 2 q)`` words long and that no neighbouring word extends.

The search follows match lengths along diagonals. The diagonal of a lag holds a match wherever
a word equals the one ``lag`` words before it. A word's earlier occurrences add a match to the
diagonals of their lags, a mismatch ends a diagonal, and one that ends with enough matches in
a row (as many as its lag) gives a run at once. The table is sparse in two ways. Lags from
``size`` to ``2 size`` only look at earlier occurrences of a word together with the ``size - 1``
words after it, since shorter matches can't make a run of such a lag. And inside a stretch
that repeats with a smaller period already, only its first words open diagonals. So even a
text of one word repeated a million times takes a number of steps near its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidewatch.llm.batches import add_columns, per_batch

LEAST_WORDS = 12
#: Lags below this are followed over every word, larger ones from repeated word groups.
DENSE_LAGS = 8
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _group_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(31))


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        end = min(most, done + step)
        apart = np.flatnonzero(a[done:end] != b[done:end])
        if len(apart):
            return done + int(apart[0])
        done, step = end, step * 2
    return most


def _openings(groups: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Where diagonals of lags from ``size`` to ``2 size`` may begin, as (lag, position)."""
    order = np.argsort(groups, kind="stable")
    again = groups[order[1:]] == groups[order[:-1]]
    before = np.full(len(groups), -1)
    before[order[1:][again]] = order[:-1][again]
    at = np.flatnonzero(before >= 0)
    at = at[(at - before[at] > size // 2) & (at - before[at] < 2 * size)]
    earlier, lags, places = before[at], [], []
    while len(at):
        far = at - earlier >= size
        lags.append((at - earlier)[far])
        places.append(at[far])
        earlier = before[earlier]
        near = (earlier >= 0) & (at - earlier < 2 * size)
        at, earlier = at[near], earlier[near]
    if lags:
        lag, place = np.concatenate(lags), np.concatenate(places)
        order = np.lexsort((place, lag))
        lag, place = lag[order], place[order]
        new = np.ones(len(lag), bool)
        new[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
        yield from zip(lag[new].tolist(), place[new].tolist())


def periodic_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, smallest period), by start, then period."""
    n = len(words)
    if n < least:
        return []
    number = {w: i for i, w in enumerate(words)}
    x = np.fromiter(map(number.__getitem__, words), np.int64, n)
    found: dict[tuple[int, int], int] = {}

    def end(lag: int, first: int, matches: int) -> None:
        """A diagonal of matches from word ``first`` on has ended."""
        if matches >= max(lag, least - lag):
            place = (first - lag, matches + lag)
            found[place] = min(lag, found.get(place, lag))

    for lag in range(1, min(DENSE_LAGS, n // 2 + 1)):
        breaks = np.concatenate([[lag - 1], np.flatnonzero(x[lag:] != x[:-lag]) + lag, [n]])
        matches = np.diff(breaks) - 1
        for i in np.flatnonzero(matches >= max(lag, least - lag)).tolist():
            end(lag, int(breaks[i]) + 1, int(matches[i]))
    size, groups = 1, x.astype(np.uint64)
    while 4 * size <= n:
        groups, size = _group_hash(groups[:-size], groups[size:]), 2 * size
        if size < DENSE_LAGS:
            continue
        if len(np.unique(groups)) == len(groups):
            break
        followed: dict[int, int] = {}
        for lag, at in _openings(groups, size):
            if at < followed.get(lag, 0):
                continue
            first = at - _equal_ahead(x[:at][::-1], x[:at - lag][::-1])
            followed[lag] = at + _equal_ahead(x[at:], x[at - lag:])
            end(lag, first, followed[lag] - first)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Every row of ``docs`` with the runs of its text and the text without the repetitions.

    Returns the original row as the struct ``doc``, then n_words, runs (start, length and
    period in words, from 0) and collapsed: the words that are left when every run keeps its
    first period only, joined by single spaces. Words are separated by ASCII white space. A
    null text counts as an empty one: no words, no runs, an empty collapsed text. Rows are
    handled one by one, so repeated rows and ids don't matter.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, runs, texts = [], [], []
        for text in batch.column("doc").field("text").cast(pa.binary()).to_pylist():
            words = (text or b"").split()
            own = periodic_runs(words, least)
            counts.append(len(words))
            runs.append([{"start": s, "length": m, "period": q} for s, m, q in own])
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            texts.append(b" ".join(words))
        return add_columns(batch, (), n_words=pa.array(counts, pa.int64()), runs=pa.array(runs, RUNS),
                           collapsed=pa.array(texts, pa.binary()).cast(pa.string()))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    span = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    schema = StructType([rows.schema["doc"], StructField("n_words", LongType()), StructField("runs", ArrayType(span)),
                         StructField("collapsed", StringType())])
    return rows.mapInArrow(per_batch(run, "doc"), schema)
