"""Run one job from the command line and write its result as Parquet.

    python -m quotestar plans.loads.history_backfill /data/landing /data/out/backfill --master local[8]
    spark-submit --py-files quotestar.zip quotestar/__main__.py plans.raw_zone.daily_top_n /data/landing /data/out/top

The job is named by its module path under ``quotestar`` and function name; it
is called with the session and the input folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quotestar.session import build_session


def resolve(path: str):
    module, _, name = path.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as module.function, e.g. plans.raw_zone.daily_top_n, not {path!r}")
    return getattr(importlib.import_module(f"quotestar.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotestar", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under quotestar, e.g. plans.raw_zone.daily_top_n")
    parser.add_argument("folder", help="folder holding the input tables as Parquet files")
    parser.add_argument("out", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    # Under spark-submit the session comes configured; the jobs do not depend on
    # its time zone (UTC days and hours are computed from the instant).
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    resolve(args.job)(spark, args.folder).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
