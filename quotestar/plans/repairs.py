"""Repairs of a star whose asset dimension holds coins under several keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.plans.loads import dedupe_fact, existing_warehouse
from quotestar.schemas import ASSET_SCHEMA, FACT_SCHEMA
from quotestar.session import freeze
from quotestar.warehouse import Warehouse


def merged_assets(assets: DataFrame) -> DataFrame:
    """One row per coin: that of its least key, with ``merged_keys``, its other keys.

    A missing category or launch date is taken from the coin's next key that has one.
    """
    def first(column: str, filled: Column) -> Column:
        return F.min(F.when(filled, F.struct("asset_key", column)))[column]

    coins = assets.groupBy("coin_id").agg(
        F.min(F.struct("asset_key", "symbol", "name", "insert_ts")).alias("row"),
        first("category", F.col("category") != "").alias("category"),
        first("launch_date", F.col("launch_date").isNotNull()).alias("launch_date"),
        F.array_sort(F.collect_set("asset_key")).alias("keys"))
    return coins.select("row.*", "coin_id", F.coalesce("category", F.lit("")).alias("category"), "launch_date",
                        F.array_remove("keys", F.col("row.asset_key")).alias("merged_keys"))


def merge_duplicate_assets(wh: Warehouse) -> DataFrame:
    """Give every coin of ``wh`` one key and move its fact rows there.

    Of several fact rows for a coin and date, the most recently inserted stays. Only
    fact partitions with moved or repeated rows are rewritten, and the dimension
    comes last: a run that fails before it can be repeated. Returns the coins.
    """
    coins = freeze(merged_assets(wh.read("asset_dim")))
    moves = coins.select(F.explode("merged_keys").alias("asset_key"), F.col("asset_key").alias("_to"))
    fact = wh.read("fact").join(moves, "asset_key", "left").withColumn("_moved", F.col("_to").isNotNull())
    fact = fact.withColumn("asset_key", F.coalesce("_to", "asset_key"))
    changed = fact.groupBy("date_key", "asset_key").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_moved").alias("_any")).where("_n > 1 or _any")
    touched = fact.join(changed, ["date_key", "asset_key"], "left_semi").select("snapshot_date").distinct()
    dates = [r["snapshot_date"] for r in touched.collect()]  # bounded by the calendar
    if dates:
        part = dedupe_fact(fact.where(F.col("snapshot_date").isin(dates)))
        wh.replace_dates("fact", freeze(part.select(*FACT_SCHEMA.fieldNames())), dates)
    if not coins.where(F.size("merged_keys") > 0).isEmpty():
        coins.select(*ASSET_SCHEMA.fieldNames()).write.mode("overwrite").parquet(wh.path("asset_dim"))
    return coins


def asset_dim_merge_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the keys of coins that hold several; returns every coin with its fact rows."""
    wh = existing_warehouse(spark, folder, "merge-assets", fact=True)
    coins = merge_duplicate_assets(wh)
    rows = wh.read("fact").groupBy("asset_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    return coins.join(rows, "asset_key", "left").select(
        "asset_key", "coin_id", "symbol", "name", "category", "launch_date", "merged_keys",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))
