"""Run one job and write its result as Parquet.

usage: python -m tidewatch AREA.JOB TABLES_DIR OUT_DIR [--master local[8]]

AREA is a module of tidewatch.plans (access, capacity, eda, forecast,
forecast_features, ingest, monitor, traffic) or ``live`` for the streaming jobs,
for example ``python -m tidewatch traffic.request_rate /data/tables /data/out/rate``.
"""

from __future__ import annotations

import argparse
import importlib

from tidewatch.session import build_session

AREAS = {"live": "tidewatch.streaming.live"}


def resolve(name: str):
    area, _, job = name.partition(".")
    module = importlib.import_module(AREAS.get(area, f"tidewatch.plans.{area}"))
    return getattr(module, job)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="AREA.JOB, e.g. traffic.request_rate")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", help="where the result is written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    resolve(args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
