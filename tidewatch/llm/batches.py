"""Arrow batches of texts, kept small however long the texts are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

BATCH_BYTES = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches so that the texts of a slice fill about ``most_bytes``.

    A single longer text makes a slice of its own; texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        rows = max(1, int(batch.num_rows * most_bytes / max(1, values.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def add_columns(batch: pa.RecordBatch, drop: tuple[str, ...], **new: pa.Array) -> pa.RecordBatch:
    """``batch`` without the columns ``drop``, followed by the columns ``new``."""
    keep = [n for n in batch.schema.names if n not in drop]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in keep] + list(new.values()), names=keep + list(new))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, lengthened until none of the ``taken`` column names equals it."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def per_batch(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text",
              most_bytes: int = BATCH_BYTES):
    """A mapInArrow function that applies ``function`` to bounded slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, most_bytes):
            yield function(batch)
    return run
