import os

from conftest import data_dir
from tidewatch.operators import monitor as mon
from tidewatch.plans import monitor


def test_recent_sample_laws(spark):
    tables = os.path.join(data_dir(), "odd")
    pool = mon.render(monitor.latest_per_series(spark, tables)).collect()
    for limit in (3, 10_000):
        rows = monitor.recent_log_sample(spark, tables, limit=limit, seed=3).collect()
        assert len(rows) == min(limit, len(pool))
        keys = [(r.bucket, r.time, r.host, r.method, r.endpoint, r.status) for r in rows]
        assert len(set(keys)) == len(keys)
        pool_rows = {tuple(p) for p in pool}
        assert all(tuple(r)[1:] in pool_rows for r in rows)
        ordered = sorted(rows, key=lambda r: r.pos)
        assert [r.pos for r in ordered] == list(range(1, len(rows) + 1))
        assert all(a.time >= b.time for a, b in zip(ordered, ordered[1:]))


def test_field_pivot_cell_law(spark):
    tables = os.path.join(data_dir(), "odd")
    points = monitor.field_pivot(spark, tables)
    cells = sum(sum(v is not None for v in (r.latency, r["count"], r.bytes)) for r in points.collect())
    raw = spark.read.parquet(os.path.join(tables, "metric_fields.parquet")).where("measurement = 'api_requests'")
    assert cells == raw.distinct().count()
