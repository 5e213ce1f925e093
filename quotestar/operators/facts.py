"""Fact rows: staged measures with both surrogate keys resolved by inner joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.schemas import FACT_COLUMNS


def resolve_keys(rows: DataFrame, assets: DataFrame, dates: DataFrame) -> DataFrame:
    """One fact row per staged row and each matching asset and date key.

    A coin_id held under two asset keys yields two rows, as the joins do; rows
    without both keys are dropped. The date dimension is bounded by the
    calendar, so it is broadcast; the asset side is left to the planner, which
    broadcasts it only while its measured size is under the threshold.
    """
    a = assets.select("coin_id", "asset_key").where(F.col("coin_id").isNotNull())
    d = dates.select(F.col("date").alias("snapshot_date"), "date_key")
    return (rows.where(F.col("coin_id").isNotNull())
            .join(a, "coin_id")
            .join(F.broadcast(d), "snapshot_date")
            .select(*FACT_COLUMNS))


def unresolved(rows: DataFrame, assets: DataFrame, dates: DataFrame) -> DataFrame:
    """Staged rows that would be dropped for want of an asset or date key."""
    a = assets.select("coin_id").distinct()
    d = dates.select(F.col("date").alias("snapshot_date")).distinct()
    no_asset = rows.join(a, "coin_id", "left_anti").withColumn("reason", F.lit("asset"))
    no_date = (rows.join(a, "coin_id", "left_semi").join(F.broadcast(d), "snapshot_date", "left_anti")
               .withColumn("reason", F.lit("date")))
    return no_asset.unionByName(no_date)
