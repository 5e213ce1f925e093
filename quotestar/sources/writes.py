"""Date-partitioned writes that compute and write every row once.

Rows are rebalanced on the partition columns: small dates share a task, and
adaptive execution splits a date that holds much of the table over several.
Nothing is counted or sampled beforehand, so the rows need not be kept for it.

Spark writes the partitions aside and puts them in place after the last task, so
a write that fails leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Least shuffled data of a write task. Every date is a file of its own, so tasks
# with many small dates take long well before they hold much data.
LEAST_TASK = "16k"
LEAST_TASK_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def write_partitions(rows: DataFrame, path: str, *columns: str, mode: str = "overwrite") -> None:
    """Write ``rows`` partitioned by ``columns``; ``overwrite`` replaces only partitions that ``rows`` hold."""
    conf = rows.sparkSession.conf
    before = conf.get(LEAST_TASK_SETTING)
    conf.set(LEAST_TASK_SETTING, LEAST_TASK)
    try:
        (rows.hint("rebalance", *columns).write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*columns).parquet(path))
    finally:
        conf.set(LEAST_TASK_SETTING, before)


def replace_dates(rows: DataFrame, path: str, column: str, dates: Collection[dt.date] = ()) -> set[dt.date | None]:
    """Overwrite the date partitions of a table that ``rows`` or ``dates`` name; return those with rows.

    A date of ``dates`` without rows ends up empty; all other partitions stay.
    Rows without a date share a partition, returned as None.
    """
    seen = Observation()
    write_partitions(rows.observe(seen, F.collect_set(F.struct(column)).alias("dates")), path, column)
    try:
        found = seen.get["dates"]
    except Py4JJavaError:  # Spark keeps no metrics of a plan that it finds to be empty
        found = rows.select(column).distinct().collect()
    filled = {r[0] for r in found}
    emptied = sorted(set(dates) - filled - {None})
    if emptied:
        # A dynamic overwrite leaves such dates alone, so each one's folder is overwritten with no rows.
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col(column).isin(emptied))
        nothing = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
        for row in stored.select(column).distinct().collect():
            nothing.write.mode("overwrite").parquet(f"{path}/{column}={row[0]}")
    return filled
