"""Shape of the physical plans: built-in expressions only, pushed filters, no whole-key windows over raw rows."""

import os
import re

import pytest

from conftest import data_dir
from tidewatch.plans import access, capacity, eda, forecast_features, monitor, traffic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("job", [
    traffic.request_rate, traffic.outage_flag, eda.inter_arrival, eda.cv_multi_window, eda.autocorrelation,
    forecast_features.ewma, forecast_features.residual_features, monitor.event_normalize,
    monitor.metrics_history, capacity.replicas_desired, access.series_tail,
])
def test_no_python_in_plan(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cooldown_replay_is_the_grouped_fold(spark, tables):
    plan = _plan(capacity.scaling_decisions(spark, tables))
    assert "FlatMapGroupsInPandas" in plan


def test_gap_window_is_sliced(spark, tables):
    plan = _plan(eda.inter_arrival(spark, tables))
    raw = [line for line in plan.splitlines() if "Window [lag(timestamp" in line]
    assert raw
    for line in raw:
        partition = re.search(r"\], \[([^\]]*)\], \[", line).group(1)
        assert "_slice" in partition


def test_top_n_limits_before_shuffle(spark, tables):
    for job in (access.series_tail, monitor.latest_per_series):
        plan = _plan(job(spark, tables))
        assert "WindowGroupLimit" in plan


def test_time_filter_reaches_scan(spark, tables):
    plan = _explain(access.time_range_filter(spark, tables))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(timestamp" in pushed[0] and "LessThan(timestamp" in pushed[0]


def test_scaling_laws(spark, tables):
    import datetime as dt

    rows = capacity.scaling_decisions(spark, tables).collect()
    policy = {r.service: r for r in spark.read.parquet(os.path.join(tables, "scaling_policy.parquet")).collect()}
    ticks = {r.tick_id: r.service for r in spark.read.parquet(os.path.join(tables, "controller_ticks.parquet")).collect()}
    by_dep = {}
    for r in rows:
        by_dep.setdefault(r.deployment, []).append(r)
    for dep, rs in by_dep.items():
        rs.sort(key=lambda r: (r.tick_at, r.tick_id))
        p = policy[ticks[rs[0].tick_id]]
        downs = [r.tick_at for r in rs if r.action == "down"]
        assert all((b - a) >= dt.timedelta(seconds=p.cooldown_s) for a, b in zip(downs, downs[1:]))
        first_set = next((i for i, r in enumerate(rs) if r.action in ("up", "down")), len(rs))
        assert all(p.min_replicas <= r.replicas <= p.max_replicas for r in rs[first_set:])


def test_report_holds_every_analysis_whole(spark, tables):
    rows = eda.traffic_eda_report(spark, tables).collect()
    assert {r.section for r in rows} == {"regimes", "gaps", "profile", "cv", "compare", "density", "acf", "errors"}

    def section(name, figure):
        return sorted((r.segment, r.timestamp or r.x, r.value) for r in rows if (r.section, r.name) == (name, figure))

    def job(run, place, value, variable=None):
        return sorted((r.segment, r[place], r[value]) for r in run(spark, tables).collect()
                      if variable is None or r.variable == variable)

    assert section("profile", "rps") == job(eda.burst_profile, "timestamp", "rps")
    assert section("errors", "error_rate") == job(eda.error_rate, "timestamp", "error_rate")
    for variable in ("rps", "throughput", "cv"):
        expected = job(eda.autocorrelation, "lag", "acf", variable)
        assert expected and [r[:2] for r in section("acf", f"{variable}_acf")] == [r[:2] for r in expected]
    for variable in ("iat", "rps", "throughput"):
        assert len(section("density", variable)) == len(job(eda.density_estimate, "x", "density", variable)) > 0
