import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import features as feat
from tidewatch.operators import forecast as fc
from tidewatch.plans import forecast

UTC = dt.timezone.utc

SMALL = fc.Preset("small", trees=40, rate=0.2, depth=3, min_leaf=5)


def _seasonal(spark, n=600):
    # A made-up daily-like cycle with a weekly bump, two sites.
    rows = []
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    for site, amp in (("a", 20), ("b", 8)):
        for i in range(n):
            y = int(30 + amp * math.sin(2 * math.pi * i / 48) + (5 if (i // 100) % 2 else 0))
            rows.append((site, t0 + dt.timedelta(minutes=i), i, y))
    return spark.createDataFrame(rows, "site string, timestamp timestamp, pos bigint, request_rate bigint")


def test_direct_model_beats_naive_for_every_site(spark):
    table = feat.direct_features(_seasonal(spark), ["site"])
    models = fc.fit_per_key(table.where("pos < 450"), "site", feat.DIRECT_FEATURES, "request_rate", SMALL)
    scored = fc.score_per_key(models, table.where("pos >= 450"), "site", feat.DIRECT_FEATURES)
    errors = scored.groupBy("site").agg(F.avg((F.col("prediction") - F.col("request_rate")) ** 2).alias("model"),
                                        F.avg((F.col("lag_1") - F.col("request_rate")) ** 2).alias("naive")).collect()
    assert sorted(r.site for r in errors) == ["a", "b"] and all(r.model < r.naive for r in errors)
    used = fc.split_counts(models, "site", feat.DIRECT_FEATURES).groupBy("site").agg(F.sum("splits").alias("n")).collect()
    assert all(0 < r.n <= 40 * 7 for r in used)


def test_early_stop_keeps_the_best_round(spark):
    table = feat.direct_features(_seasonal(spark, 300), ["site"])
    preset = fc.Preset("es", trees=60, rate=0.9, depth=3, min_leaf=5, patience=3)
    used = fc.fit_per_key(table, "site", feat.DIRECT_FEATURES, "request_rate", preset).collect()
    assert all(1 <= r.trees_used < 60 for r in used)


@pytest.fixture
def quick_presets(monkeypatch):
    """The jobs with few trees, so that each runs in seconds."""
    for family, (features, label, preset, naive) in forecast.FAMILIES.items():
        quick = fc.Preset(family, trees=15, rate=0.2, depth=3, min_leaf=20, patience=preset.patience and 5)
        monkeypatch.setitem(forecast.FAMILIES, family, (features, label, quick, naive))
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scores_follow_their_laws(spark, quick_presets):
    rows = forecast.forecast_score(spark, quick_presets)
    off = rows.where((F.abs(F.col("predicted_rate") - F.col("baseline") - F.col("predicted_residual")) > 1e-9)
                     | (F.abs(F.col("actual") - F.col("predicted_rate") - F.col("error")) > 1e-9))
    assert rows.count() > 1000 and off.count() == 0
    assert rows.select("site", "timestamp").distinct().count() == rows.count()
    assert forecast.train_residual(spark, quick_presets).count() == rows.count()
    assert forecast.train_direct(spark, quick_presets).count() > 1000
    stopped = forecast.train_early_stop(spark, quick_presets).groupBy("site").agg(F.count_distinct("trees_used").alias("n"))
    assert all(r.n == 1 for r in stopped.collect())


def test_latest_and_next_buckets(spark, quick_presets):
    latest = {r.site: r for r in forecast.forecast_latest(spark, quick_presets).collect()}
    steps = forecast.forecast_steps(spark, quick_presets, steps=2).collect()
    assert sorted((r.site, r.step) for r in steps) == sorted((s, k) for s, r in latest.items() if not r.error for k in (1, 2))
    for r in steps:
        assert r.timestamp == latest[r.site].timestamp + dt.timedelta(minutes=r.step) and r.predicted_rate >= 0
    plan = forecast.forecast_capacity_plan(spark, quick_presets).collect()
    assert {r.site for r in plan} == {s for s, r in latest.items() if not r.error}


def test_comparison_ranking_and_stored_run(spark, quick_presets, scratch):
    grid = forecast.model_comparison(spark, quick_presets, widths_min=(5, 15)).collect()
    assert len({(r.family, r.width_min, r.site) for r in grid}) == len(grid) and {r.width_min for r in grid} == {5, 15}
    assert all(math.isclose(r.rmse, math.sqrt(r.mse)) and r.mae <= r.rmse + 1e-12 for r in grid)
    ranks = forecast.feature_importance(spark, quick_presets).where("site = 'search'").orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == list(range(1, 16)) and ranks[0].splits >= ranks[-1].splits
    out = os.path.join(scratch, "run")
    records = forecast.training_run(spark, quick_presets, "2.1", out).collect()
    assert {r.model_version for r in records} == {"2.1"} and {r.features for r in records} == {18}
    assert forecast.ModelStore(spark, out).load("residual").count() == len(records)


def test_forecasts_with_stored_models_fit_nothing(spark, quick_presets, scratch, monkeypatch):
    fresh = forecast.forecast_latest(spark, quick_presets).orderBy("site").collect()
    for version in ("1.0", "1.1"):
        forecast.training_run(spark, quick_presets, version, scratch)
    assert forecast.ModelStore(spark, scratch).log.latest()[1]["model_version"] == "1.1"

    def refuse(*args, **kwargs):
        raise AssertionError("a stored model needs no fit")

    monkeypatch.setattr(fc, "fit_per_key", refuse)
    assert forecast.forecast_latest(spark, quick_presets, models_dir=scratch).orderBy("site").collect() == fresh
    assert forecast.forecast_steps(spark, quick_presets, 1, models_dir=scratch).count() == sum(not r.error for r in fresh)
    assert forecast.forecast_capacity_plan(spark, quick_presets, models_dir=scratch).count() > 0
    assert forecast.feature_importance(spark, quick_presets, models_dir=scratch).count() > 0
    with pytest.raises(LookupError):
        forecast.ModelStore(spark, scratch).load("direct")


@pytest.fixture
def uneven_sites(spark, quick_presets, scratch):
    """A made-up log: a busy site, one with a last request after silent days, one that was hardly used before."""
    t0, rows = dt.datetime(2024, 3, 1, tzinfo=UTC), []
    for i in range(900):
        rows += [("busy", t0 + dt.timedelta(minutes=i, seconds=k)) for k in range(3 + i % 7)]
        rows.append(("quiet", t0 + dt.timedelta(minutes=i)))
    rows.append(("quiet", t0 + dt.timedelta(days=3)))
    rows += [("late", t0)] * 200 + [("late", t0 + dt.timedelta(days=2, minutes=i)) for i in range(40)]
    log = spark.createDataFrame(rows, "site string, timestamp timestamp").selectExpr(
        "'h' AS host", "timestamp", "'GET / HTTP/1.0' AS request", "200 AS status", "5L AS bytes", "site")
    log.write.parquet(f"{scratch}/access_log.parquet")
    return scratch


def test_quiet_sites_stop_no_forecast(spark, uneven_sites):
    latest = {r.site: r for r in forecast.forecast_latest(spark, uneven_sites).collect()}
    assert set(latest) == {"busy", "quiet", "late"}
    assert latest["quiet"].error == forecast.NOT_ENOUGH and latest["quiet"].timestamp is None
    assert latest["late"].error is None and latest["late"].predicted_rate == latest["late"].baseline
    assert latest["busy"].predicted_residual != 0
    for job in (forecast.train_residual, forecast.train_direct, forecast.train_early_stop, forecast.forecast_score):
        assert {"busy", "late"} <= {r.site for r in job(spark, uneven_sites).collect()}
    grid = forecast.model_comparison(spark, uneven_sites, widths_min=(1,)).collect()
    assert {(r.family, r.site) for r in grid} >= {(f, s) for f in forecast.FAMILIES for s in ("busy", "late")}
    assert {"busy", "late"} <= {r.site for r in forecast.training_run(spark, uneven_sites).collect()}
    assert {r.site for r in forecast.forecast_steps(spark, uneven_sites, 2).collect()} == {"busy", "late"}


def test_aging_models_are_stored_and_scored_by_week(spark, quick_presets, scratch):
    rows = forecast.model_aging(spark, quick_presets, scratch).collect()
    assert len({r[:3] for r in rows}) == len(rows) and all(r.week >= r.trained_before for r in rows)
    assert all(r.trained_before.weekday() == 0 and r.week.weekday() == 0 for r in rows)
    assert all((r.rmse is None) == (r.error == forecast.NOT_ENOUGH) for r in rows)
    stored = forecast.ModelStore(spark, scratch).load("aging", schema="site string, trained_before timestamp")
    assert {tuple(r) for r in stored.collect()} == {r[:2] for r in rows if not r.error}
    assert all(r.rmse < 1.5 * r.baseline_rmse for r in rows if r.buckets > 1000)
