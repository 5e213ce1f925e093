"""Exact order statistics per group without gathering a group in one task.

The rows are sorted globally by (group keys, value) with range partitioning
and numbered by partition offsets; a row's position in its group is its
global number minus the group's first number. A group holding a third of all
rows is thus sorted and numbered by many tasks, like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.operators.keys import number_rows


def group_positions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows with non-null ``value`` plus ``_pos`` (1-based rank in the group by
    value) and ``_n`` (the group's size)."""
    rows = df.where(F.col(value).isNotNull())
    # The row hash breaks ties, so even one repeated value can be split by range.
    tie = F.xxhash64(*rows.columns)
    numbered = number_rows(rows, [*[F.col(k) for k in keys], F.col(value), tie])
    bounds = numbered.groupBy(*keys).agg(F.min("_rn").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return (numbered.join(bounds, list(keys))
            .withColumn("_pos", F.col("_rn") - F.col("_first") + 1).drop("_rn", "_first"))


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 least: int = 1) -> DataFrame:
    """Exact median of ``value`` per group of at least ``least`` values; the mean
    of the two middle values for an even count."""
    pos = group_positions(df, keys, value)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = pos.where(F.col("_n") >= least).where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.groupBy(*keys).agg(F.avg(value).alias(name))
