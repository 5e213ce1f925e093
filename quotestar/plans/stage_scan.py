"""Date-partitioned staging of the raw zone and date-range scans over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.plans.raw_zone import RAW_COLUMNS
from quotestar.session import fresh_dir
from quotestar.sources.writes import write_partitions
from quotestar.sources.tables import quotes


def write_partitioned(rows: DataFrame, path: str, column: str = "snapshot_date") -> None:
    """Store rows split by date, so date predicates read only their partitions."""
    write_partitions(rows, path, column)


def scan_dates(spark: SparkSession, path: str, start: str, end: str,
               column: str = "snapshot_date") -> DataFrame:
    """Rows of dates ``start``..``end`` (inclusive); other partitions are pruned."""
    df = spark.read.parquet(path)
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def stage_date_range_scan(spark: SparkSession, folder: str, start: str = "2024-01-01",
                          end: str = "2024-06-30") -> DataFrame:
    """Raw rows staged by date, then read back for one date range only."""
    path = f"{fresh_dir(spark, 'stage-scan')}/stage"
    write_partitioned(quotes(spark, folder), path)
    return scan_dates(spark, path, start, end).select(*RAW_COLUMNS)
