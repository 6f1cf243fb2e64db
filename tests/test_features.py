import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import features as feat
from tidewatch.operators import series

UTC = dt.timezone.utc


def _series(spark, values_by_key):
    rows = []
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    for key, values in values_by_key.items():
        for i, v in enumerate(values):
            rows.append((key, t0 + dt.timedelta(minutes=i), i, v))
    return spark.createDataFrame(rows, "site string, timestamp timestamp, pos bigint, request_rate bigint")


def _sequential(values, alpha):
    out, m = [None], None
    for i, y in enumerate(values):
        m = y if i == 0 else (1 - alpha) * m + alpha * y
        out.append(m)
    return out[: len(values)]


def test_ewma_documented_example(spark):
    s = _series(spark, {"a": [10, 20, 0, 30]})
    out = feat.with_baseline(s, ["site"]).orderBy("pos").collect()
    slow = [r.ewma_slow for r in out]
    fast = [r.ewma_fast for r in out]
    assert slow[0] is None and fast[0] is None
    assert slow[1:] == pytest.approx([10, 10.2, 9.996])
    assert fast[1:] == pytest.approx([10, 11.5, 9.775])
    assert [r.baseline for r in out][1:] == pytest.approx([10, 10.59, 9.9297])
    assert [r.residual for r in out][1:] == pytest.approx([10, -10.59, 20.0703])


@pytest.mark.parametrize("block", [3, 16, 64])
def test_blocked_ewma_matches_sequential_loop(spark, block):
    rnd = random.Random(block)
    data = {k: [rnd.randint(0, 50) for _ in range(n)] for k, n in [("a", 700), ("b", 1), ("c", 65)]}
    s = _series(spark, data)
    out = feat.ewma_past(s, ["site"], "request_rate", {"slow": 0.02, "fast": 0.15}, block=block)
    got = {(r.site, r.pos): (r.slow, r.fast) for r in out.collect()}
    for key, values in data.items():
        slow, fast = _sequential(values, 0.02), _sequential(values, 0.15)
        for i in range(len(values)):
            gs, gf = got[(key, i)]
            if i == 0:
                assert gs is None and gf is None
            else:
                assert gs == pytest.approx(slow[i], rel=1e-12) and gf == pytest.approx(fast[i], rel=1e-12)


def test_features_use_only_the_past(spark):
    base = [5, 7, 9, 4, 6, 8, 10, 3, 2, 6, 7, 5, 9, 12, 4]
    changed = list(base)
    changed[9] = 100
    a = feat.residual_features(_series(spark, {"s": base}), ["site"]).where("pos <= 9").orderBy("pos")
    b = feat.residual_features(_series(spark, {"s": changed}), ["site"]).where("pos <= 9").orderBy("pos")
    cols = feat.RESIDUAL_FEATURES
    ra, rb = a.select(*cols).collect(), b.select(*cols).collect()
    assert len(ra) == 4 and ra == rb


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("s", 0.0, 2.0), ("s", 10.0, 8.0), ("s", 20.0, 25.0), ("s", 30.0, 30.0)],
                               "site string, actual double, predicted double")
    r = feat.regression_metrics(df, ["site"]).first()
    assert r.n == 4 and r.mse == pytest.approx(8.25) and r.mae == pytest.approx(2.25)
    assert r.rmse == pytest.approx(2.872281, rel=1e-6) and r.r2 == pytest.approx(0.934) and r.mape == pytest.approx(0.15)


def test_constant_actuals_r2(spark):
    df = spark.createDataFrame([("p", 3.0, 3.0), ("p", 3.0, 3.0), ("q", 3.0, 3.0), ("q", 3.0, 4.0)],
                               "site string, actual double, predicted double")
    r2 = {r.site: r.r2 for r in feat.regression_metrics(df, ["site"]).collect()}
    assert r2 == {"p": 1.0, "q": 0.0}


def test_dense_series_laws(spark):
    t0 = dt.datetime(2024, 3, 1, 0, 0, 5, tzinfo=UTC)
    offsets = [0, 1, 1, 130, 400, 401, 4000]  # seconds after t0, with a repeated row
    rows = [("x", t0 + dt.timedelta(seconds=o)) for o in offsets] + [("y", t0)]
    log = spark.createDataFrame(rows, "site string, timestamp timestamp")
    out = series.request_rate(log, 60).collect()
    per_site = {}
    for r in out:
        per_site.setdefault(r.site, []).append(r)
    assert sum(r.request_rate for r in per_site["x"]) == len(offsets)
    xs = sorted(per_site["x"], key=lambda r: r.timestamp)
    assert all((b.timestamp - a.timestamp) == dt.timedelta(minutes=1) for a, b in zip(xs, xs[1:]))
    assert len(xs) == 67 and sum(r.is_imputed for r in xs) == 67 - 4
    assert [r.request_rate for r in per_site["y"]] == [1]
