"""Tables that outlive a run: a log of commits over Parquet folders that never change.

A commit first writes its data to a new folder and then one numbered log entry that names the
folders that make up the table from now on. The entry appears by a rename, so a run that
breaks off leaves the table as it was, and trying again adds nothing twice. Readers of an
earlier version keep its files: nothing is deleted here, and ``CommitLog.folders`` tells which
folders the latest version still needs. One writer at a time; a second one that commits the
same number is refused.

``publish`` serves tables that are read as plain folders, without a log.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import utc_date
from tidewatch.session import move, names_in, path_exists


class CommitLog:
    """Numbered JSON entries in ``<path>/log``; the highest number is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def numbers(self) -> list[int]:
        return sorted(int(n) for n in names_in(self.spark, f"{self.path}/log") if n.isdigit())

    def entry(self, number: int) -> dict:
        return json.loads(self.spark.read.text(f"{self.path}/log/{number:08d}", wholetext=True).first()[0])

    def latest(self) -> tuple[int, dict]:
        """The current number and entry; (0, {}) for a new table."""
        numbers = self.numbers()
        return (numbers[-1], self.entry(numbers[-1])) if numbers else (0, {})

    def commit(self, number: int, entry: dict) -> None:
        target, draft = f"{self.path}/log/{number:08d}", f"{self.path}/log/_{uuid.uuid4().hex}"
        self.spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.text(draft)
        if path_exists(self.spark, target):
            raise RuntimeError(f"Another run has committed version {number} of {self.path}.")
        move(self.spark, draft, target)


class DatedTable:
    """A table in one folder per UTC date; a commit replaces or drops whole dates, others stay as they are."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str = "time") -> None:
        self.log, self.schema, self.time = CommitLog(spark, path), schema, time

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """The current rows, of all dates or of some."""
        folders = self.log.latest()[1].get("dates", {})
        paths = [f"{self.log.path}/{folder}" for date, folder in sorted(folders.items()) if dates is None or date in dates]
        spark = self.log.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, dates: list[str], drop_before: str | None = None, **notes: str) -> None:
        """Make ``rows`` the content of ``dates``; dates before ``drop_before`` leave the table.

        ``notes`` stay in the log entry until a later commit changes them.
        """
        number, entry = self.log.latest()
        data = f"data/{uuid.uuid4().hex}"
        dated = rows.withColumn("date", utc_date(self.time).cast("string"))
        if dates:
            dated.hint("rebalance", "date").write.partitionBy("date").parquet(f"{self.log.path}/{data}")
        filled = {n.removeprefix("date=") for n in names_in(self.log.spark, f"{self.log.path}/{data}")}
        folders = {d: f for d, f in entry.get("dates", {}).items() if d not in dates}
        folders |= {d: f"{data}/date={d}" for d in dates if d in filled}
        if drop_before is not None:
            folders = {d: f for d, f in folders.items() if d >= drop_before}
        self.log.commit(number + 1, entry | notes | {"dates": folders})


def dates_of(rows: DataFrame, time: str) -> list[str]:
    """The UTC dates that ``rows`` touch; their number is bounded by the calendar."""
    return sorted(r[0] for r in rows.select(utc_date(time).cast("string")).distinct().collect() if r[0])


def publish(spark: SparkSession, out_dir: str, draft: str | None = None, replace: bool = False) -> None:
    """Bring finished folders of ``draft`` into ``out_dir``, where each is read as a plain table.

    With ``replace`` they take the place of the folders of that name, which move to
    ``out_dir/replaced``; otherwise their files join them. Renaming the draft to
    ``out_dir/ready`` is the point of no return. What a broken-off run left there is brought
    in first, so call this (without a draft) before reading the tables to add to them.
    """
    if draft is not None:
        publish(spark, out_dir)
        move(spark, draft, f"{out_dir}/ready/{'replace' if replace else 'add'}-{uuid.uuid4().hex}")
    for load in names_in(spark, f"{out_dir}/ready"):
        ready = f"{out_dir}/ready/{load}"
        for table in names_in(spark, ready):
            _bring_in(spark, f"{ready}/{table}", f"{out_dir}/{table}",
                      f"{out_dir}/replaced/{load}/{table}" if load.startswith("replace") else None)


def _bring_in(spark: SparkSession, source: str, target: str, old: str | None) -> None:
    if old and path_exists(spark, target) and not path_exists(spark, old):
        move(spark, target, old)
    if not path_exists(spark, target):
        move(spark, source, target)
        return
    for name in names_in(spark, source):
        if "=" in name:
            _bring_in(spark, f"{source}/{name}", f"{target}/{name}", None)
        elif not name.startswith(("_", ".")):
            move(spark, f"{source}/{name}", f"{target}/{name}")


class PointStore:
    """Request points, one per identity (service, time, tags), with the fields of the highest entry_id.

    ``merge`` rewrites only the dates of the points that it gets. As the entry_id is stored,
    merging the same messages again, or late ones in any order, gives the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, identity: list[str], fields: list[str], schema: str) -> None:
        self.table = DatedTable(spark, path, schema)
        self.identity, self.fields = identity, fields

    def merge(self, points: DataFrame, drop_before: str | None = None, **notes: str) -> list[str]:
        """Add ``points`` (evaluated several times: pass a stored table) and return the dates they touch."""
        dates = dates_of(points, "time")
        columns = ["entry_id", *self.identity, *self.fields]
        rows = self.table.read(dates).select(columns).unionByName(points.select(columns))
        newest = F.max_by(F.struct("entry_id", *self.fields), F.col("entry_id")).alias("newest")
        merged = rows.groupBy(*self.identity).agg(newest).select("newest.entry_id", *self.identity,
                                                                 *[f"newest.{f}" for f in self.fields])
        self.table.replace(merged, dates, drop_before, **notes)
        return dates

    def points(self, dates: list[str] | None = None) -> DataFrame:
        return self.table.read(dates).select(*self.identity, *self.fields)
