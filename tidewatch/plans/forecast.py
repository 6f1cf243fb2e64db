"""Forecasting jobs: per-site boosted-tree models on residual and direct features.

Train and test parts come from the chronological split of each site's access rows;
features are built separately on each part, so the exponential averages restart on
the test part. A job fits the models it needs, or takes stored ones: ``training_run`` keeps
its models in a folder that the other jobs accept as ``models_dir``. Sites with too little
traffic for a model are forecast by their baseline alone, or by their previous count.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators import capacity as cap
from tidewatch.operators import features as feat
from tidewatch.operators import forecast as fc
from tidewatch.operators import series
from tidewatch.plans.access import access_log
from tidewatch.plans.forecast_features import split_rate_series
from tidewatch.session import run_dir, stored
from tidewatch.sources.stored_tables import CommitLog
from tidewatch.sources.tables import read_table

#: Features, label and preset of each model family, and the forecast where a site has no model (0 if none).
FAMILIES = {
    "residual": (feat.RESIDUAL_FEATURES, "residual", fc.RESIDUAL_PRESET, None),
    "direct": (feat.DIRECT_FEATURES, "request_rate", fc.DIRECT_PRESET, "lag_1"),
    "early_stop": (feat.DIRECT_FEATURES, "request_rate", fc.EARLY_STOP_PRESET, "lag_1"),
}

MODEL = "site string, model binary, trees_used int"


class ModelStore:
    """Per-site models under one folder. Every save adds a version; the latest of a family is used."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = CommitLog(spark, f"{path.rstrip('/')}/models")

    def save(self, models: DataFrame, family: str, **notes: str) -> int:
        number, _ = self.log.latest()
        data = f"data/{uuid.uuid4().hex}"
        models.write.parquet(f"{self.log.path}/{data}")
        self.log.commit(number + 1, {"family": family, "data": data} | notes)
        return number + 1

    def load(self, family: str, version: int | None = None, schema: str = MODEL) -> DataFrame:
        """The models of a version, or the latest ones of the family."""
        for number in reversed(self.log.numbers()):
            if version in (None, number) and (entry := self.log.entry(number))["family"] == family:
                return self.log.spark.read.schema(schema).parquet(f"{self.log.path}/{entry['data']}")
        raise LookupError(f"No {family} model is stored in {self.log.path}.")


@dataclass
class Fitted:
    """Per-site models of one family, with the stored feature tables they were fitted on."""

    family: str
    models: DataFrame
    train: DataFrame | None = None
    test: DataFrame | None = None

    def score(self, rows: DataFrame, out: str = "prediction") -> DataFrame:
        return fc.score_per_key(self.models, rows, "site", FAMILIES[self.family][0], out, FAMILIES[self.family][3])


def feature_table(spark: SparkSession, tables_dir: str, family: str, width_s: int = 60, fraction: float = 0.8) -> DataFrame:
    """Features built separately on the train and test part of every site (keys site, split)."""
    rate = split_rate_series(spark, tables_dir, width_s, fraction)
    build = feat.residual_features if family == "residual" else feat.direct_features
    return build(rate, ["site", "split"])


def fitted(spark: SparkSession, tables_dir: str, family: str) -> Fitted:
    """Fit one model per site for a family ('residual', 'direct' or 'early_stop') and store the models."""
    features, label, preset, _ = FAMILIES[family]
    table = stored(feature_table(spark, tables_dir, family), "features")
    train = table.where(F.col("split") == "train")
    models = stored(fc.fit_per_key(train, "site", features, label, preset), "models")
    return Fitted(family, models, train, table.where(F.col("split") == "test"))


def residual_model(spark: SparkSession, tables_dir: str, models_dir: str | None) -> Fitted:
    """The residual models stored in ``models_dir``, or newly fitted ones without it."""
    if models_dir is None:
        return fitted(spark, tables_dir, "residual")
    return Fitted("residual", ModelStore(spark, models_dir).load("residual"))


def train_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site residual model (500 trees) scored on the test part: residual and predicted residual."""
    f = fitted(spark, tables_dir, "residual")
    return f.score(f.test, "predicted_residual").select("site", "timestamp", "residual", "predicted_residual")


def train_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site direct count model (300 trees) scored on the test part."""
    f = fitted(spark, tables_dir, "direct")
    return f.score(f.test).select("site", "timestamp", "request_rate", "prediction")


def train_early_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site direct model stopped by a time-ordered validation set, with the trees kept."""
    f = fitted(spark, tables_dir, "early_stop")
    return f.score(f.test).join(f.models.select("site", "trees_used"), "site", "left").select(
        "site", "timestamp", "request_rate", "prediction", "trees_used")


def forecast_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt forecast counts (baseline + predicted residual) on the test buckets, with the error."""
    f = fitted(spark, tables_dir, "residual")
    predicted_rate = F.col("baseline") + F.col("predicted_residual")
    return f.score(f.test, "predicted_residual").select(
        "site", "timestamp",
        F.col("request_rate").cast("double").alias("actual"),
        "baseline", "predicted_residual",
        predicted_rate.alias("predicted_rate"),
        (F.col("request_rate") - predicted_rate).alias("error"),
    )


def feature_importance(spark: SparkSession, tables_dir: str, top_n: int = 15, models_dir: str | None = None) -> DataFrame:
    """Top features of each site's residual model by number of tree splits."""
    counts = fc.split_counts(residual_model(spark, tables_dir, models_dir).models, "site", feat.RESIDUAL_FEATURES)
    w = Window.partitionBy("site").orderBy(F.col("splits").desc(), "feature")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n).select(
        "site", "rank", "feature", "splits")


def recent_rows(log: DataFrame, hours: float) -> DataFrame:
    """Each site's rows after its latest timestamp minus ``hours``.

    The earliest of these limits is read first, so the scan skips everything older.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hours * 3600.0))
    limits = stored(log.groupBy("site").agg((F.max("timestamp") - span).alias("_after")), "recent-limits")
    earliest = limits.agg(F.unix_micros(F.min("_after"))).first()[0]
    return log.where(F.col("timestamp") > F.timestamp_micros(F.lit(earliest or 0))).join(limits, "site").where(
        F.col("timestamp") > F.col("_after")).drop("_after")


MIN_BUCKETS = 10
NOT_ENOUGH = "Not enough data points"


def forecast_latest(spark: SparkSession, tables_dir: str, hours: float = 24.0, models_dir: str | None = None) -> DataFrame:
    """Predict each site's last bucket of its recent traffic with its residual model.

    Every site has a row: one with fewer than 10 buckets says so in ``error``, and one
    without a model is forecast by its baseline.
    """
    model = residual_model(spark, tables_dir, models_dir)
    rate = series.request_rate(recent_rows(access_log(spark, tables_dir), hours), 60)
    buckets = rate.groupBy("site").agg(F.count(F.lit(1)).alias("_buckets"))
    rows = feat.residual_features(rate, ["site"])
    last = rows.withColumn("_r", F.row_number().over(Window.partitionBy("site").orderBy(F.col("timestamp").desc())))
    last = last.where(F.col("_r") == 1).drop("_r").join(buckets, "site").where(F.col("_buckets") >= MIN_BUCKETS)
    scored = model.score(last, "predicted_residual")
    ok = scored.select(
        "site", "timestamp",
        F.col("request_rate").cast("double").alias("actual_rate"),
        "baseline", "predicted_residual",
        F.greatest(F.lit(0.0), F.col("baseline") + F.col("predicted_residual")).alias("predicted_rate"),
        F.col("roll_std_5").alias("volatility"),
        "burst_strength",
        F.lit(None).cast("string").alias("error"),
    )
    short = buckets.where(F.col("_buckets") < MIN_BUCKETS).select(
        "site", F.lit(None).cast("timestamp").alias("timestamp"),
        *[F.lit(None).cast("double").alias(c) for c in
          ("actual_rate", "baseline", "predicted_residual", "predicted_rate", "volatility", "burst_strength")],
        F.lit(NOT_ENOUGH).alias("error"),
    )
    return ok.unionByName(short)


def forecast_steps(spark: SparkSession, tables_dir: str, steps: int = 5, hours: float = 24.0,
                   models_dir: str | None = None) -> DataFrame:
    """Forecast each site's next ``steps`` buckets, feeding each floored prediction back as a count.

    Each step appends one bucket per site to the series, rebuilds the features (all
    of them look only at earlier buckets) and scores the new bucket; the series is
    read from stored tables, so no step is computed again.
    """
    model = residual_model(spark, tables_dir, models_dir)
    rate = series.request_rate(recent_rows(access_log(spark, tables_dir), hours), 60)
    counts = rate.groupBy("site").agg(F.count(F.lit(1)).alias("_n"))
    current = stored(rate.join(counts.where(F.col("_n") >= MIN_BUCKETS), "site", "left_semi").select(
        "site", "timestamp", "pos", F.col("request_rate").cast("double").alias("request_rate")
    ), "recent-series")
    outputs = []
    for step in range(1, steps + 1):
        tail = current.groupBy("site").agg(F.max("pos").alias("pos"), F.max("timestamp").alias("_t"))
        nxt = tail.select("site", (F.col("_t") + F.expr("INTERVAL 60 SECONDS")).alias("timestamp"),
                          (F.col("pos") + 1).alias("pos"), F.lit(0.0).alias("request_rate"))
        extended = current.unionByName(nxt)
        rows = feat.residual_features(extended, ["site"]).join(nxt.select("site", "pos"), ["site", "pos"])
        scored = model.score(rows, "predicted_residual")
        pred = stored(scored.select(
            "site", F.lit(step).alias("step"), "timestamp", "pos", "baseline", "predicted_residual",
            F.greatest(F.lit(0.0), F.col("baseline") + F.col("predicted_residual")).alias("predicted_rate"),
        ), "forecast-step")
        outputs.append(pred.drop("pos"))
        current = current.unionByName(
            pred.select("site", "timestamp", "pos", F.col("predicted_rate").alias("request_rate")))
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result.withColumn("step", F.col("step").cast("int"))


def model_comparison(spark: SparkSession, tables_dir: str, widths_min: tuple[int, ...] = (1, 5, 15)) -> DataFrame:
    """Direct, early-stopped and residual models at 1, 5 and 15 minutes, scored on counts per site.

    One job fits the models of all families, widths and sites side by side. Families with
    the same features share their table.
    """
    parts = []
    for width in widths_min:
        for families in (("residual",), ("direct", "early_stop")):
            features, label, _, naive = FAMILIES[families[0]]
            parts.append(feature_table(spark, tables_dir, families[0], width * 60).select(
                F.lit(width).cast("int").alias("width_min"), "site", "timestamp", F.lit(",".join(families)).alias("families"),
                F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.col(label).cast("double").alias("y"),
                (F.col("baseline") if families[0] == "residual" else F.lit(0.0)).alias("base"),
                (F.col(naive).cast("double") if naive else F.lit(0.0)).alias("naive"),
                (F.col("split") == "train").alias("is_train")))
    table = stored(reduce(DataFrame.unionByName, parts), "comparison-features")
    rows = table.withColumn("family", F.explode(F.split("families", ",")))
    keys = ["family", "width_min", "site"]
    scored = fc.fit_and_score(rows, keys, {family: preset for family, (_, _, preset, _) in FAMILIES.items()})
    return feat.regression_metrics(scored, keys, "actual", "predicted")


def training_run(spark: SparkSession, tables_dir: str, model_version: str = "1.0", out_dir: str | None = None) -> DataFrame:
    """Train, evaluate on residuals, store the models with a JSON metrics record, reload and verify.

    The reloaded models must give the same predictions as the fitted ones on the test
    rows; otherwise the run fails. A later run with the same ``out_dir`` adds a version, and
    forecasting jobs take the folder as their ``models_dir``. Returns this run's record.
    """
    f = fitted(spark, tables_dir, "residual")
    out = out_dir or run_dir(spark, "training-run")
    trained_at = dt.datetime.now(dt.timezone.utc).isoformat()
    store = ModelStore(spark, out)
    number = store.save(f.models, f.family, model_version=model_version, trained_at=trained_at)
    scored = stored(f.score(f.test, "predicted_residual"), "scored")
    again = Fitted(f.family, store.load(f.family, number)).score(f.test, "_again").select("site", "timestamp", "_again")
    if scored.join(again, ["site", "timestamp"]).where(F.col("predicted_residual") != F.col("_again")).limit(1).count():
        raise RuntimeError("reloaded models score differently")
    metrics = feat.regression_metrics(scored, ["site"], "residual", "predicted_residual")
    samples = f.train.groupBy("site").agg(F.count(F.lit(1)).alias("train_samples"))
    record = metrics.join(samples, "site", "left").select(
        "site", "mae", "mse", "rmse", "r2", F.coalesce("train_samples", F.lit(0)).alias("train_samples"),
        F.col("n").alias("test_samples"), F.lit(len(feat.RESIDUAL_FEATURES)).alias("features"),
        F.lit(model_version).alias("model_version"), F.lit(trained_at).alias("trained_at"),
    )
    record.coalesce(1).write.json(f"{out}/metrics/{number:08d}")
    return spark.read.schema(record.schema).json(f"{out}/metrics/{number:08d}")


def model_aging(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """How the error of a residual model grows with its age, week by week after its training.

    One model per site and Monday is fitted on everything before that Monday, stored, and
    read back to forecast all later buckets. ``baseline_rmse`` is the error of the
    exponential baseline alone. A site with fewer than 10 feature rows before a Monday has no
    model then: ``rmse`` is NULL and ``error`` says so.
    """
    features, label, preset, _ = FAMILIES["residual"]
    rate = series.request_rate(access_log(spark, tables_dir), 60)
    rows = stored(feat.residual_features(rate, ["site"]), "features")
    monday, week = F.date_trunc("week", F.col("first") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 7 DAYS")
    spans = rate.groupBy("site").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    cuts = spans.where(monday + week <= F.col("last")).select("site", F.explode(F.sequence(monday + week, F.col("last"), week))
                                                              .alias("trained_before"))
    cuts = stored(cuts.withColumn("model_of", F.concat_ws(" ", F.date_format("trained_before", "yyyy-MM-dd"), "site")), "cuts")
    paired = rows.join(cuts, "site")
    before = paired.where(F.col("timestamp") < F.col("trained_before"))
    enough = stored(before.groupBy("model_of").agg(F.count("*").alias("_n")).where(F.col("_n") >= MIN_BUCKETS), "enough-rows")
    models = fc.fit_per_key(before.join(enough, "model_of", "left_semi"), "model_of", features, label, preset)
    store = ModelStore(spark, models_dir or run_dir(spark, "model-aging"))
    number = store.save(models.join(cuts, "model_of"), "aging")
    reloaded = store.load("aging", number, "site string, trained_before timestamp, model_of string, model binary")
    scored = fc.score_per_key(reloaded.select("model_of", "model"), paired.where(F.col("timestamp") >= F.col("trained_before")),
                              "model_of", features, "predicted_residual")
    miss = F.greatest(F.lit(0.0), F.col("baseline") + F.col("predicted_residual")) - F.col("request_rate")
    plain = F.col("baseline") - F.col("request_rate")
    weeks = scored.groupBy("model_of", "site", "trained_before", F.date_trunc("week", "timestamp").alias("week")).agg(
        F.count("*").alias("buckets"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"))
    fitted_on = F.col("_n").isNotNull()
    return weeks.join(enough, "model_of", "left").select(
        "site", "trained_before", "week", "buckets", F.when(fitted_on, F.col("rmse")).alias("rmse"), "baseline_rmse",
        F.when(~fitted_on, F.lit(NOT_ENOUGH)).alias("error"))


def forecast_capacity_plan(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Replica recommendation per site from its model forecast of the latest bucket."""
    latest = forecast_latest(spark, tables_dir, models_dir=models_dir).where(F.col("error").isNull())
    policy = read_table(spark, tables_dir, "scaling_policy").withColumnRenamed("service", "site")
    rows = latest.select(
        "site", "timestamp",
        (F.col("actual_rate") / F.lit(60.0)).alias("demand"),
        (F.col("predicted_rate") / F.lit(60.0)).alias("forecast"),
    ).join(policy, "site")
    return cap.with_desired(rows).select("site", "timestamp", "demand", "forecast", "mode", "desired")
