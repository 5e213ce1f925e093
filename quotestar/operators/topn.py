"""Top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def market_cap_order() -> list[Column]:
    """Largest market cap first, nulls last, ties by coin_id ascending."""
    return [F.col("market_cap_usd").desc_nulls_last(), F.col("coin_id").asc_nulls_last()]


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def top_n_by_market_cap(df: DataFrame, n: int = 10, groups: Sequence[str] = ("snapshot_date",),
                        position: str = "position") -> DataFrame:
    """The ``n`` largest assets of every snapshot (per ``groups``)."""
    return top_n_per_group(df, list(groups), market_cap_order(), n, position)
