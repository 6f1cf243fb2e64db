"""Boosted-tree forecasters per key (site), fitted and applied inside grouped tasks.

A site's feature table has one row per time bucket, so its size follows the length of the
log, not the number of requests, and one task can fit it. Sites are fitted side by side; a
fitted model is a row of a DataFrame that holds the trees as bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewatch.functions.boosting import BoostedTrees, fit


@dataclass(frozen=True)
class Preset:
    """Squared-error boosted trees with row and feature sampling of 0.8 and seed 42."""

    name: str
    trees: int
    rate: float
    depth: int
    min_leaf: int
    sampling: float = 0.8
    seed: int = 42
    patience: int | None = None


# Presets of the forecasting models: trees, learning rate, depth, rows per leaf.
RESIDUAL_PRESET = Preset("residual", trees=500, rate=0.05, depth=6, min_leaf=150)
DIRECT_PRESET = Preset("direct", trees=300, rate=0.05, depth=7, min_leaf=100)
EARLY_STOP_PRESET = Preset("early_stop", trees=500, rate=0.05, depth=7, min_leaf=100, patience=50)

VALIDATION_SHARE = 0.2


def fit_rows(x: np.ndarray, y: np.ndarray, preset: Preset) -> BoostedTrees:
    """Fit one preset on rows in time order.

    With a ``patience`` in the preset, the last fifth of the rows is the validation set:
    training stops once its error stops improving, and the trees up to the best round are
    kept. A single row is watched itself.
    """
    cut = int(len(x) * (1 - VALIDATION_SHARE)) if preset.patience else len(x)
    valid = None
    if preset.patience:
        valid = (x[cut:], y[cut:]) if 0 < cut < len(x) else (x, y)
        cut = cut or len(x)
    return fit(x[:cut], y[:cut], trees=preset.trees, rate=preset.rate, depth=preset.depth, min_rows=preset.min_leaf,
               row_share=preset.sampling, feature_share=preset.sampling, seed=preset.seed, valid=valid,
               patience=preset.patience or 0)


def fit_per_key(train: DataFrame, key: str, features: list[str], label: str, preset: Preset,
                order: str = "timestamp") -> DataFrame:
    """One fitted model per key value: ``key``, model (bytes) and trees_used. Keys without rows have no model."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        model = fit_rows(rows[features].to_numpy(dtype=float), rows[label].to_numpy(dtype=float), preset)
        return pd.DataFrame({key: [rows[key].iloc[0]], "model": [model.to_bytes()], "trees_used": [len(model.value)]})

    return train.select(key, order, label, *[f for f in features if f not in (label, order)]).groupBy(key).applyInPandas(
        run, f"`{key}` string, model binary, trees_used int")


def score_per_key(models: DataFrame, rows: DataFrame, key: str, features: list[str], out: str = "prediction",
                  fallback: str | None = None) -> DataFrame:
    """``rows`` with ``out``, the prediction of their key's model.

    Rows of a key without a model get the value of the column ``fallback``, or 0.
    """
    def run(part: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if part.empty or model.empty:
            return part.assign(**{out: part[fallback].astype(float) if fallback else 0.0})
        trees = BoostedTrees.from_bytes(bytes(model["model"].iloc[0]))
        return part.assign(**{out: trees.predict(part[features].to_numpy(dtype=float))})

    schema = StructType([*rows.schema.fields, StructField(out, DoubleType())])
    return rows.groupBy(key).cogroup(models.groupBy(key)).applyInPandas(run, schema)


def fit_and_score(rows: DataFrame, keys: list[str], presets: dict[str, Preset], order: str = "timestamp") -> DataFrame:
    """Fit one model per combination of ``keys`` in a single job and predict its test rows.

    ``rows`` has the keys, one of which is ``family`` and names a preset; ``order``; x (all
    features as one array, so that families may differ in theirs); y; base, which is added
    to a prediction; naive, the prediction where a key has no training rows; and is_train.
    Returns the keys, actual and predicted.
    """
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order)
        train, test = part[part["is_train"]], part[~part["is_train"]]
        if train.empty or test.empty:
            predicted = test["naive"]
        else:
            model = fit_rows(np.stack(train["x"].to_list()), train["y"].to_numpy(), presets[part["family"].iloc[0]])
            predicted = model.predict(np.stack(test["x"].to_list()))
        return test[keys].assign(actual=test["y"] + test["base"], predicted=predicted + test["base"])

    schema = StructType([*[rows.schema[k] for k in keys], StructField("actual", DoubleType()),
                         StructField("predicted", DoubleType())])
    return rows.select(*keys, order, "x", "y", "base", "naive", "is_train").groupBy(*keys).applyInPandas(run, schema)


def split_counts(models: DataFrame, key: str, features: list[str]) -> DataFrame:
    """How often each key's trees split on each feature: ``key``, feature, splits."""
    def run(batches):
        for rows in batches:
            for name, data in zip(rows[key], rows["model"]):
                counts = BoostedTrees.from_bytes(bytes(data)).split_counts()
                yield pd.DataFrame({key: name, "feature": features, "splits": np.resize(counts, len(features))})

    return models.select(key, "model").mapInPandas(run, f"`{key}` string, feature string, splits long").where(
        F.col("feature").isNotNull())
