"""Toxicity of documents from a few dense features and gradient-boosted trees.

The features are densities of insulting words, their closeness to words that address the
reader, capitals, exclamation marks and words with masked letters. Insults come from a short
general list and from word stems learned from labelled documents, so inflected insults of
any language count. Isotonic regression turns the trees' scores into probabilities.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.boosting import BoostedTrees, fit
from tidewatch.llm.batches import add_columns, free_name, per_batch
from tidewatch.llm.labelled import labelled_sample

SAMPLE_ROWS = 4000
FOLDS = 5
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: A stem must occur in this many toxic documents and in this share of them, so that copies of
#: one text don't make a stem, and this many times as often as in other documents.
LEAST_DOCS, LEAST_SHARE, LEAST_RATIO = 4, 0.02, 15.0
NEAR_WORDS = 4

#: Common English, German, French and Spanish insults.
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown imbecile
    idioten dumm arschloch trottel abschaum wertlos widerlich connard abruti ordure minable pitoyable
    imbécile estúpido idiota basura escoria patético asqueroso inútil
    """.split())

#: Words that address the reader in the same languages.
ADDRESS = frozenset("you your yours yourself du dich dir dein deine tu toi vous votre ton tú usted ustedes".split())

WORD = re.compile(r"[^\W\d_]+")
MASKED = re.compile(r"[^\W\d_][*@$#0-9]+[^\W\d_]")


@dataclass
class Lexicon:
    """Learned stems by length; a word matches if it starts with one of them."""

    stems: frozenset[str] = frozenset()
    heads: frozenset[str] = field(init=False)

    def __post_init__(self) -> None:
        self.heads = frozenset(s[:STEM_LENGTHS[0]] for s in self.stems)

    def has(self, word: str) -> bool:
        return any(word[:n] in self.stems for n in STEM_LENGTHS)


def stems_of(words: set[str]) -> set[str]:
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def learn_lexicon(words: list[set[str]], toxic: np.ndarray) -> Lexicon:
    """Stems that toxic documents hold far more often than the others.

    Only stems seen in enough toxic documents are counted in the other ones, so memory
    follows the toxic part of the bounded sample.
    """
    counts = Counter(s for i in np.flatnonzero(toxic) for s in stems_of(words[i]))
    often = {s for s, n in counts.items() if n >= max(LEAST_DOCS, LEAST_SHARE * toxic.sum())}
    heads = {s[:STEM_LENGTHS[0]] for s in often}
    others = Counter(s for i in np.flatnonzero(~toxic)
                     for s in stems_of({w for w in words[i] if w[:STEM_LENGTHS[0]] in heads}) & often)
    ratio = max(1, int((~toxic).sum())) / max(1, int(toxic.sum()))
    return Lexicon(frozenset(s for s in often if counts[s] * ratio >= LEAST_RATIO * (others[s] + 0.5)))


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Dense features of one text; an empty text has zeros only."""
    words = WORD.findall(text.lower())
    n = max(1, len(words))
    heads, first = lexicon.heads, STEM_LENGTHS[0]
    learned = [i for i, w in enumerate(words) if w[:first] in heads and lexicon.has(w)]
    listed = [i for i, w in enumerate(words) if w in INSULTS]
    hits = sorted({*learned, *listed})
    near = sum(any(w in ADDRESS for w in words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    letters = text.encode()
    size = max(1, len(letters))
    codes = np.frombuffer(letters, np.uint8)
    capitals = int(np.count_nonzero((codes >= 65) & (codes <= 90)))
    loud = letters.count(b"!") + letters.count(b"?")
    masked = len(MASKED.findall(text))
    return [100 * len(learned) / n, float(len({words[i] for i in learned})), 100 * len(listed) / n,
            float(len(listed)), 100 * near / n, 100 * capitals / size, 100 * loud / size, 100 * masked / n,
            float(np.log1p(len(words)))]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    score_at: np.ndarray
    chance_at: np.ndarray

    def predict(self, texts: list[str]) -> np.ndarray:
        x = np.array([features(t, self.lexicon) for t in texts], dtype=float).reshape(len(texts), -1)
        return np.interp(self.trees.predict(x), self.score_at, self.chance_at)


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Monotone calibration: pool neighbouring scores until their mean labels never fall."""
    if not len(score):
        return np.zeros(1), np.zeros(1)
    values, at = np.unique(score, return_inverse=True)
    blocks: list[list[float]] = []
    for low, total, weight in zip(values, np.bincount(at, label), np.bincount(at)):
        blocks.append([low, low, total, weight])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, high, total, weight = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + total, blocks[-1][3] + weight]
    ends = np.array([[b[0], b[1]] for b in blocks]).ravel()
    return ends, np.repeat([b[2] / b[3] for b in blocks], 2)


def fit_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit lexicon, trees and calibration on the labelled texts.

    Each fold's features use a lexicon learned from the other folds, and calibration uses
    scores of trees that have not seen the text, so neither is judged on its own answers.
    """
    toxic = np.asarray(labels) > 0
    words = [set(WORD.findall(t.lower())) for t in texts]
    fold = np.arange(len(texts)) % FOLDS
    x = np.zeros((len(texts), len(features("", Lexicon()))))
    for k in range(FOLDS):
        others = np.flatnonzero(fold != k)
        lexicon = learn_lexicon([words[i] for i in others], toxic[others])
        for i in np.flatnonzero(fold == k):
            x[i] = features(texts[i], lexicon)
    options = dict(trees=60, rate=0.1, depth=3, min_rows=max(2, len(texts) // 200), loss="logistic")
    unseen = np.zeros(len(texts))
    for k in range(FOLDS):
        unseen[fold == k] = fit(x[fold != k], toxic[fold != k], **options).predict(x[fold == k])
    return ToxicityModel(learn_lexicon(words, toxic), fit(x, toxic, **options), *isotonic(unseen, toxic))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, in one task on an executor.

    ``labels`` has doc_id and label (1: toxic). Without labelled documents the model
    scores everything 0.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values("doc_id")
        model = fit_toxicity(rows["text"].tolist(), rows["label"].to_numpy(dtype=float))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    sample = labelled_sample(docs, labels, sample_rows).coalesce(1)
    row = sample.mapInPandas(run, "model binary").first()
    return pickle.loads(bytes(row["model"])) if row else fit_toxicity([], np.zeros(0))


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with ``column``: the probability that the text is toxic.

    Null texts are scored like empty ones. An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = free_name("_text", [*docs.columns, column])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(source).to_pylist()]
        return add_columns(batch, (source, column), **{column: pa.array(shared.value.predict(texts), pa.float64())})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != column]
    return docs.withColumn(source, F.col("text")).mapInArrow(
        per_batch(run, source), ", ".join([*kept, f"`{column}` double"]))
