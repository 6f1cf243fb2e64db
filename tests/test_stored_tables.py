import datetime as dt
import os

import pytest
from conftest import assert_same_rows, data_dir

from tidewatch.plans import monitor
from tidewatch.sources import events as ev
from tidewatch.sources.stored_tables import CommitLog


def test_a_second_run_on_the_same_store_adds_nothing(spark, scratch):
    tables, store = os.path.join(data_dir(), "odd"), os.path.join(scratch, "points")
    first = monitor.point_upsert(spark, tables, store)
    again = monitor.point_upsert(spark, tables, store)
    assert_same_rows(first.collect(), again.collect())
    assert again.count() == monitor.event_normalize(spark, tables).select(*ev.IDENTITY).distinct().count()


def test_merges_in_any_order_rewrite_only_their_dates(spark, scratch):
    tables = os.path.join(data_dir(), "odd")
    points = monitor.event_normalize(spark, tables)
    whole = monitor.point_store(spark, os.path.join(scratch, "whole"))
    whole.merge(points)
    parts = monitor.point_store(spark, os.path.join(scratch, "parts"))
    for k in (2, 0, 1, 2):
        parts.merge(points.where(f"entry_id % 3 = {k}"))
    assert_same_rows(parts.points().collect(), whole.points().collect())

    before = whole.table.log.latest()[1]["dates"]
    some = sorted(before)[1]
    assert whole.merge(points.where(f"date(time) = '{some}'")) == [some]
    after = whole.table.log.latest()[1]["dates"]
    assert {d for d in before if before[d] != after[d]} == {some} and set(before) == set(after)


def test_an_empty_store_and_a_second_writer(spark, scratch):
    store = monitor.point_store(spark, os.path.join(scratch, "empty"))
    assert store.points().count() == 0
    point = [(1, "s", dt.datetime(2024, 3, 1), "/", "GET", "200", "h", 1.0, 1, 2)]
    store.merge(spark.createDataFrame(point, monitor.POINT_SCHEMA).limit(0))
    store.merge(spark.createDataFrame(point, monitor.POINT_SCHEMA))
    assert store.points().count() == 1
    log = CommitLog(spark, os.path.join(scratch, "empty"))
    with pytest.raises(RuntimeError):
        log.commit(log.latest()[0], {})
