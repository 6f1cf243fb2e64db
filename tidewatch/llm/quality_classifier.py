"""Document quality by nearest-neighbour voting in a latent-semantic space.

Every text is described by how often its character classes follow each other, how its
words end and how much of it repeats. A singular value decomposition of a bounded labelled
sample turns these term weights into short latent vectors. The sample's vectors and labels
are broadcast; every document is compared with all of them in exact blocked matrix
products, and its most similar neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, free_name, per_batch
from tidewatch.llm.labelled import labelled_sample

SAMPLE_ROWS = 6000
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 512

#: Marks with a class of their own; letters, digits, white space and the rest have one each.
MARKS = b"\n.,;:!?'\"()[]{}<>|#*$%&@/\\-_=+~^`"
CLASSES = 5 + len(MARKS)
REPEAT_TERMS = 8


def _class_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[ord("a"):ord("z") + 1] = 1
    table[128:] = 1
    table[ord("A"):ord("Z") + 1] = 2
    table[ord("0"):ord("9") + 1] = 3
    table[list(b" \t\r\x0b\x0c")] = 4
    for i, mark in enumerate(MARKS):
        table[mark] = 5 + i
    return table


CLASS_OF = _class_table()
TERMS = CLASSES * CLASSES + REPEAT_TERMS


def term_weights(text: bytes | None) -> np.ndarray:
    """Damped frequencies of a text's terms; all zero for an empty text.

    The first terms are pairs of character classes, per 1000 characters. The last ones say
    how large a share of the 3-word windows repeats earlier ones, spread over a scale.
    """
    out = np.zeros(TERMS, dtype=np.float32)
    if not text:
        return out
    classes = CLASS_OF[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES)
    out[:-REPEAT_TERMS] = np.log1p(pairs * (1000.0 / len(text)))
    words = text.split()
    windows = len(words) - 2
    if windows > 0:
        repeated = 1 - len(set(zip(words, words[1:], words[2:]))) / windows
        out[TERMS - REPEAT_TERMS:] = 4 * (repeated > np.arange(REPEAT_TERMS) / REPEAT_TERMS + 0.05)
    return out


@dataclass
class Neighbours:
    """The latent space and the labelled points in it."""

    centre: np.ndarray
    projection: np.ndarray
    points: np.ndarray
    labels: np.ndarray

    def vectors(self, weights: np.ndarray) -> np.ndarray:
        latent = (weights - self.centre) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled points, weighted by cosine similarity."""
        out = np.full(len(weights), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(weights) if k else 0, BLOCK):
            cosine = self.vectors(weights[start:start + BLOCK]) @ self.points.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            share = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6)
            out[start:start + BLOCK] = (share * self.labels[near]).sum(axis=1) / share.sum(axis=1)
        return out


def fit_neighbours(weights: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Neighbours:
    """Latent space of the labelled term weights and the place of every labelled text in it."""
    if not len(weights):
        return Neighbours(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                          np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    centre = weights.mean(axis=0)
    spread = (weights - centre).astype(np.float64)
    _, vectors = np.linalg.eigh(spread.T @ spread)
    model = Neighbours(centre, vectors[:, ::-1][:, :dimensions].astype(np.float32), np.zeros((0, 1)), labels)
    model.points = model.vectors(weights).astype(np.float32)
    model.labels = labels.astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Neighbours:
    """Fit on at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and label (0 or 1). Only the sample's term weights, a few
    kilobytes a document, leave the executors.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [term_weights(t).tobytes() for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())],
                                          ["doc_id", "label", "weights"])

    sample = labelled_sample(docs, labels, sample_rows)
    rows: pd.DataFrame = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "label", F.col("text").cast("binary").alias("text")).mapInArrow(
        per_batch(run), "doc_id long, label int, weights binary").toPandas().sort_values("doc_id")
    weights = np.frombuffer(b"".join(bytes(w) for w in rows["weights"]), np.float32).reshape(-1, TERMS)
    return fit_neighbours(weights, rows["label"].to_numpy(dtype=np.float32))


def score(docs: DataFrame, model: Neighbours, column: str = "score") -> DataFrame:
    """``docs`` with ``column``: how likely the text is good, from 0 to 1.

    Null and empty texts are scored as texts without any terms. An existing column of that
    name is replaced; without labelled points every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = free_name("_text", [*docs.columns, column])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = np.stack([term_weights(t) for t in batch.column(source).to_pylist()])
        return add_columns(batch, (source, column), **{column: pa.array(shared.value.vote(weights), pa.float64())})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != column]
    return docs.withColumn(source, F.col("text").cast("binary")).mapInArrow(
        per_batch(run, source), ", ".join([*kept, f"`{column}` double"]))
