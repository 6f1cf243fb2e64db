import os

import pytest
from conftest import assert_same_rows, data_dir, duck

from tidewatch.plans import upkeep
from tidewatch.sources.stored_tables import DatedTable


def test_daily_loads_equal_one_pass_and_run_again_safely(spark, scratch, monkeypatch):
    tables = os.path.join(data_dir(), "odd")
    expected = duck(tables).execute(upkeep.POINT_STORE_UPKEEP_SQL).fetchall()
    replace, calls = DatedTable.replace, []

    def broken_once(self, *args, **kwargs):
        calls.append(self.log.path)
        if len(calls) == 6:
            raise OSError("lost connection")
        replace(self, *args, **kwargs)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(DatedTable, "replace", broken_once)
        upkeep.point_store_upkeep(spark, tables, scratch)
    assert_same_rows(upkeep.point_store_upkeep(spark, tables, scratch).collect(), expected)
    before = upkeep.totals_table(spark, scratch).log.latest()
    assert_same_rows(upkeep.point_store_upkeep(spark, tables, scratch).collect(), expected)
    assert upkeep.totals_table(spark, scratch).log.latest() == before
    kept = upkeep.point_store(spark, f"{scratch}/points").table.log.latest()[1]["dates"]
    assert len(kept) <= upkeep.KEEP_DAYS + 1
