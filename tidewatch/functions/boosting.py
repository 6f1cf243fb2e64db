"""Gradient-boosted trees on binned numpy arrays, for one bounded training set at a time.

Spark decides which rows belong together (one group per site, or one bounded labelled
sample); this helper fits and scores that group inside a task. Trees are complete binary
trees of a fixed depth stored as flat arrays, so scoring a batch of rows is a few array
look-ups per tree and a fitted model travels as one small byte string.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """A fitted ensemble: ``feature``/``cut`` hold the inner nodes, ``value`` the leaves."""

    base: float
    edges: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, base=self.base, edges=self.edges, feature=self.feature, cut=self.cut,
                            value=self.value)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> BoostedTrees:
        z = np.load(io.BytesIO(data))
        return BoostedTrees(float(z["base"]), z["edges"], z["feature"], z["cut"], z["value"])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Raw scores: the prediction itself for squared error, the log-odds for 'logistic'."""
        bins = _bin(np.asarray(x, dtype=float), self.edges)
        out = np.full(len(bins), self.base)
        for f, c, v in zip(self.feature, self.cut, self.value):
            out += v[_leaf(bins, f, c)]
        return out

    def split_counts(self) -> np.ndarray:
        """How often each feature splits a node, the usual importance measure."""
        used = self.feature[self.cut < BINS]
        return np.bincount(used, minlength=len(self.edges))


def _edges(x: np.ndarray) -> np.ndarray:
    """Up to BINS - 1 inner quantile borders per feature, padded with infinity."""
    edges = np.full((x.shape[1], BINS - 1), np.inf)
    for j in range(x.shape[1]):
        cuts = np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
        edges[j, :len(cuts)] = cuts
    return edges


def _bin(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    x = np.nan_to_num(x, nan=-np.inf, posinf=np.finfo(float).max, neginf=-np.inf)
    return np.stack([np.searchsorted(edges[j], x[:, j]) for j in range(len(edges))], axis=1).astype(np.int32)


def _leaf(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Leaf number of every row in one tree; node n has the children 2n + 1 and 2n + 2."""
    flat, width = bins.ravel(), bins.shape[1]
    at, start = np.zeros(len(bins), dtype=np.int32), np.arange(len(bins)) * width
    for _ in range(int(np.log2(len(feature) + 1))):
        at = 2 * at + 1 + (flat[start + feature[at]] > cut[at])
    return at - len(feature)


def fit(x: np.ndarray, y: np.ndarray, *, trees: int, rate: float, depth: int, min_rows: int = 1,
        row_share: float = 1.0, feature_share: float = 1.0, loss: str = "squared", penalty: float = 1.0,
        seed: int = 42, valid: tuple[np.ndarray, np.ndarray] | None = None, patience: int = 50) -> BoostedTrees:
    """Fit boosted trees for squared error or the logistic loss.

    With ``valid`` rows given, training stops once their error has not improved for
    ``patience`` rounds, and the trees up to the best round are kept. An empty training
    set gives a model that always answers 0.
    """
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    inner = 2 ** depth - 1
    if not len(x):
        return BoostedTrees(0.0, np.full((x.shape[1], BINS - 1), np.inf), np.zeros((0, inner), np.int16),
                            np.zeros((0, inner), np.int16), np.zeros((0, inner + 1)))
    rng = np.random.default_rng(seed)
    edges = _edges(x)
    bins = _bin(x, edges)
    n, width = bins.shape
    logistic = loss == "logistic"
    mean = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if logistic else float(y.mean())
    base = float(np.log(mean / (1 - mean))) if logistic else mean
    score = np.full(n, base)
    features, cuts, values = [], [], []
    if valid is not None:
        held, held_y = _bin(np.asarray(valid[0], dtype=float), edges), np.asarray(valid[1], dtype=float)
        held_score, best, best_round = np.full(len(held), base), np.inf, 0
    for _ in range(trees):
        rows = np.flatnonzero(rng.random(n) < row_share) if row_share < 1 else np.arange(n)
        used = np.sort(rng.choice(width, max(1, round(width * feature_share)), replace=False))
        p = 1 / (1 + np.exp(-score)) if logistic else None
        grad = p - y if logistic else score - y
        hess = p * (1 - p) if logistic else None
        tree = _grow(bins[rows], grad[rows], None if hess is None else hess[rows], used, depth, min_rows, penalty)
        tree = (tree[0], tree[1], tree[2] * rate)
        score += tree[2][_leaf(bins, tree[0], tree[1])]
        for keep, part in zip((features, cuts, values), tree):
            keep.append(part)
        if valid is not None:
            held_score += tree[2][_leaf(held, tree[0], tree[1])]
            error = _error(held_score, held_y, logistic)
            if error < best:
                best, best_round = error, len(values)
            elif len(values) - best_round >= patience:
                break
    keep = best_round if valid is not None else len(values)
    return BoostedTrees(base, edges, np.array(features[:keep], np.int16).reshape(-1, inner),
                        np.array(cuts[:keep], np.int16).reshape(-1, inner),
                        np.array(values[:keep]).reshape(-1, inner + 1))


def _error(score: np.ndarray, y: np.ndarray, logistic: bool) -> float:
    if not len(y):
        return 0.0
    return float(np.mean(np.logaddexp(0, score) - y * score) if logistic else np.mean((score - y) ** 2))


def _grow(bins, grad, hess, used, depth, min_rows, penalty):
    """One tree, level by level: a histogram per node and feature, then the best cut of each node."""
    feature = np.zeros(2 ** depth - 1, dtype=np.int16)
    cut = np.full(2 ** depth - 1, BINS, dtype=np.int16)
    node = np.zeros(len(bins), dtype=np.int32)
    columns = [np.ascontiguousarray(bins[:, f]) for f in used]
    for level in range(depth):
        nodes = 2 ** level
        best = np.full(nodes, 1e-12)
        first = nodes - 1
        shift = node * BINS
        for f, column in zip(used, columns):
            key = shift + column
            size = nodes * BINS
            g = np.bincount(key, grad, size).reshape(nodes, BINS).cumsum(axis=1)
            c = np.bincount(key, minlength=size).reshape(nodes, BINS).cumsum(axis=1)
            h = c if hess is None else np.bincount(key, hess, size).reshape(nodes, BINS).cumsum(axis=1)
            all_g, all_h, all_c = g[:, -1:], h[:, -1:], c[:, -1:]
            gain = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                    - all_g ** 2 / (all_h + penalty))
            gain[(c < min_rows) | (all_c - c < min_rows)] = 0
            at = gain.argmax(axis=1)
            top = gain[np.arange(nodes), at]
            better = top > best
            best[better] = top[better]
            feature[first:first + nodes][better] = f
            cut[first:first + nodes][better] = at[better]
        here = node + first
        node = 2 * node + (bins[np.arange(len(bins)), feature[here]] > cut[here])
    g = np.bincount(node, grad, 2 ** depth)
    h = np.bincount(node, hess, 2 ** depth)
    return feature, cut, -g / (h + penalty)
