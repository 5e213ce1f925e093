"""Histories built from the current raw zone: asset versions, gapless prices, a
market index and the boards that late files changed.

Windows run over one coin's daily rows or over snapshot dates, both bounded by
the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.functions.selection import current_rows, daily_rows
from quotestar.operators.topn import top_n_by_market_cap
from quotestar.plans.raw_zone import daily_top_n_rows
from quotestar.session import fresh_dir, freeze
from quotestar.sources.payloads import utc_date
from quotestar.sources.tables import quotes


def by_day() -> Window:
    """Each coin's rows in date order."""
    return Window.partitionBy("coin_id").orderBy("snapshot_date")


def asset_history_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One row per coin and period in which its symbol and name held, written as a table.

    Padding and the symbol's case make no difference; days without a symbol or
    name are skipped.
    """
    daily = daily_rows(current_rows(quotes(spark, folder))).select(
        "coin_id", "snapshot_date", F.lower(F.trim("symbol")).alias("symbol"), F.trim("name").alias("name"))
    spelled = daily.where("symbol <> '' AND name <> ''").withColumn(
        "_before", F.lag(F.struct("symbol", "name")).over(by_day()))
    starts = spelled.where(~F.struct("symbol", "name").eqNullSafe(F.col("_before")))
    versions = starts.select(
        "coin_id", F.row_number().over(by_day()).cast("long").alias("version"), "symbol", "name",
        F.col("snapshot_date").alias("valid_from"),
        F.date_sub(F.lead("snapshot_date").over(by_day()), 1).alias("valid_to"))
    path = fresh_dir(spark, "asset-history")
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def filled_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's price on every day from its first to its last, missing days carried forward."""
    daily = daily_rows(current_rows(quotes(spark, folder))).where("price_usd IS NOT NULL")
    until = F.coalesce(F.date_sub(F.lead("snapshot_date").over(by_day()), 1), "snapshot_date")
    return (daily.withColumn("_until", until)
            .withColumn("date", F.explode(F.sequence("snapshot_date", "_until")))
            .select("coin_id", "date", "price_usd", "market_cap_usd",
                    F.datediff("date", "snapshot_date").alias("age_days")))


def top10_cap_index(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """An index of the daily top ``n`` weighted by market cap, chained from date to date from 100.

    Each date's change is that of the coins on the board of the date before, so a
    coin entering or leaving the board does not move the index.
    """
    daily = freeze(daily_rows(current_rows(quotes(spark, folder))).select("coin_id", "snapshot_date", "market_cap_usd"))
    in_order = Window.orderBy("snapshot_date")
    dates = freeze(daily.select("snapshot_date").distinct().withColumn("_next", F.lead("snapshot_date").over(in_order)))
    base = top_n_by_market_cap(daily, n).where("market_cap_usd > 0").join(F.broadcast(dates), "snapshot_date").select(
        "coin_id", F.col("_next").alias("snapshot_date"), F.col("market_cap_usd").alias("_base"))
    moves = daily.where("market_cap_usd > 0").join(base, ["coin_id", "snapshot_date"]).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("constituents"), (F.sum("market_cap_usd") / F.sum("_base")).alias("_change"))
    first = F.row_number().over(in_order) == 1
    return dates.join(moves, "snapshot_date", "left").select(
        "snapshot_date", F.when(~first, F.coalesce("constituents", F.lit(0))).alias("constituents"),
        (F.product(F.coalesce("_change", F.lit(1.0))).over(in_order) * 100).alias("index_level"))


def restated_top_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Where each date's top ``n``, as known when the day ended, differs from today's."""
    q = quotes(spark, folder)

    def board(rows: DataFrame, side: str) -> DataFrame:
        return daily_top_n_rows(rows, n).select(
            "snapshot_date", "coin_id", F.col("position").cast("int").alias(f"{side}_position"),
            F.col("market_cap_usd").alias(f"{side}_market_cap"))
    known = board(q.where(utc_date("landed_at") <= F.col("snapshot_date")), "published")
    both = known.join(board(q, "current"), ["snapshot_date", "coin_id"], "full")
    same = (F.col("published_position").eqNullSafe(F.col("current_position"))
            & F.col("published_market_cap").eqNullSafe(F.col("current_market_cap")))
    return both.where(~same).select("snapshot_date", "coin_id", "published_position", "current_position",
                                    "published_market_cap", "current_market_cap")
