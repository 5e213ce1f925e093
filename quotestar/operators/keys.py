"""Consecutive surrogate keys for new dimension rows.

A global ``row_number()`` runs in one task. For a load that may add many rows,
the new rows are range-partitioned and sorted instead, frozen in the shared
checkpoint folder (range boundaries come from sampling and must not change),
and numbered as partition offset plus position within the partition. Only the
per-partition counts, one row per partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.session import freeze


def max_key(dim: DataFrame, key: str) -> int:
    """The highest key, or 0 for an empty dimension: one scalar, read once.

    Reading it once pins the base before the dimension is appended to.
    """
    row = dim.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "_rn") -> DataFrame:
    """Add 1, 2, 3, ... in ``order`` without gathering the rows in one task."""
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = freeze(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_m0") + 1).drop(
        "_pid", "_mid", "_m0", "_off")


def assign_keys(new_rows: DataFrame, base: int, key: str, order: Sequence[Column]) -> DataFrame:
    """Give ``new_rows`` keys base+1, base+2, ... in ``order``."""
    numbered = number_rows(new_rows, order)
    return numbered.withColumn(key, (F.lit(base) + F.col("_rn")).cast("long")).drop("_rn")


def assign_keys_small(new_rows: DataFrame, base: int, key: str, order: Sequence[Column]) -> DataFrame:
    """Keys for a set bounded by the calendar (dates): one ordered window is enough."""
    w = Window.orderBy(*order)
    return new_rows.withColumn(key, (F.lit(base) + F.row_number().over(w)).cast("long"))
