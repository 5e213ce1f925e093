"""Analyst reports over the star schema: the joined view, trends, monthly
summaries, category returns and integrity checks of the fact table.

The fact may hold a cell twice when a day was loaded twice; the trend reports
first keep one "day row" per asset and date, the most recently inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.functions.selection import arg_max
from quotestar.operators.series import trailing_window
from quotestar.sources.tables import asset_dim, date_dim, snapshot_fact

FACT_VALUES = ["price_usd", "price_change_percentage_24h", "market_cap_usd", "volume_24h_usd",
               "market_cap_rank"]


def day_rows(fact: DataFrame, tie: str) -> DataFrame:
    """One fact row per (asset_key, snapshot_date): greatest insert_ts, then greatest ``tie``."""
    keep = ["asset_key", "snapshot_date", "date_key", *FACT_VALUES, "insert_ts"]
    return arg_max(fact, ["asset_key", "snapshot_date"], ["insert_ts", tie], keep)


def star_view(fact: DataFrame, assets: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows with asset and calendar attributes (inner joins).

    The date dimension is bounded by the calendar and broadcast. Joining on
    the date as well as the key lets Spark prune fact partitions by date.
    """
    a = assets.select("asset_key", "coin_id", "symbol", "name", "category")
    d = dates.select("date_key", F.col("date").alias("snapshot_date"), "year", "quarter", "month",
                     "week", "day_of_week", "is_weekend")
    return fact.join(a, "asset_key").join(F.broadcast(d), ["date_key", "snapshot_date"]).select(
        "snapshot_date", "date_key", "asset_key", "coin_id", "symbol", "name", "category",
        "year", "quarter", "month", "week", "day_of_week", "is_weekend", *FACT_VALUES)


def star_join_view(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with their asset and calendar attributes."""
    return star_view(snapshot_fact(spark, folder), asset_dim(spark, folder), date_dim(spark, folder))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and day: price, previous observed price, percent change, 7-day mean."""
    d = day_rows(snapshot_fact(spark, folder), "price_usd")
    order = Window.partitionBy("asset_key").orderBy("snapshot_date")
    out = d.select(
        "asset_key", "snapshot_date", "price_usd",
        F.lag("snapshot_date").over(order).alias("prev_date"),
        F.lag("price_usd").over(order).alias("prev_price"),
        F.avg("price_usd").over(trailing_window(7, "asset_key")).alias("mean_7d"))
    pct = F.try_divide(F.lit(100.0) * (F.col("price_usd") - F.col("prev_price")), F.col("prev_price"))
    return out.select("asset_key", "snapshot_date", "price_usd", "prev_date",
                      "prev_price", F.when(F.col("prev_price") != 0, pct).alias("pct_change"), "mean_7d")


def market_cap_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and day: market cap, the day's total, and the asset's share of it."""
    d = day_rows(snapshot_fact(spark, folder), "market_cap_usd")
    totals = d.groupBy("snapshot_date").agg(F.sum("market_cap_usd").alias("day_total"))
    j = d.join(totals, "snapshot_date")
    share = F.when(F.col("day_total") != 0, F.try_divide("market_cap_usd", "day_total"))
    return j.select("asset_key", "snapshot_date", "market_cap_usd", "day_total", share.alias("share"))


def volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin, year and Sunday-based week: total and mean volume and days observed."""
    fact = snapshot_fact(spark, folder)
    a = asset_dim(spark, folder).select("asset_key", "coin_id")
    dd = date_dim(spark, folder).select("date_key", "year", "week")
    j = fact.join(a, "asset_key").join(F.broadcast(dd), "date_key")
    best = F.max(F.struct("insert_ts", (-F.col("asset_key")).alias("nk"), "volume_24h_usd",
                          "year", "week")).alias("b")
    day = j.groupBy("coin_id", "snapshot_date").agg(best).select(
        "coin_id", F.col("b.year").alias("year"), F.col("b.week").alias("week"),
        F.col("b.volume_24h_usd").alias("v"))
    return day.groupBy("coin_id", "year", "week").agg(
        F.sum("v").alias("total_volume"), F.avg("v").alias("mean_volume"),
        F.count(F.lit(1)).alias("days_observed"))


def monthly_asset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and month: open, high, low, close and mean price, mean volume, days."""
    d = day_rows(snapshot_fact(spark, folder), "price_usd").withColumn(
        "month", F.trunc("snapshot_date", "month"))
    priced = F.when(F.col("price_usd").isNotNull(), F.struct("snapshot_date", "price_usd"))
    return d.groupBy("asset_key", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.min(priced)["price_usd"].alias("open_price"), F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"), F.max(priced)["price_usd"].alias("close_price"),
        F.avg("price_usd").alias("mean_price"), F.avg("volume_24h_usd").alias("mean_volume"))


def category_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly price return of assets per category."""
    d = day_rows(snapshot_fact(spark, folder), "price_usd").where(F.col("price_usd") > 0)
    d = d.withColumn("month", F.trunc("snapshot_date", "month"))
    monthly = d.groupBy("asset_key", "month").agg(
        F.count(F.lit(1)).alias("_days"),
        (F.max(F.struct("snapshot_date", "price_usd"))["price_usd"]
         / F.min(F.struct("snapshot_date", "price_usd"))["price_usd"] - 1).alias("ret"))
    monthly = monthly.where(F.col("_days") >= 2)
    cats = (asset_dim(spark, folder).where(F.col("category").isNotNull() & (F.col("category") != ""))
            .select("asset_key", F.explode(F.array_distinct(F.split("category", ", "))).alias("category")))
    return monthly.join(cats, "asset_key").groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("assets"), F.avg("ret").alias("mean_return"))


def duplicate_asset_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Coins holding more than one surrogate key in the asset dimension."""
    return (asset_dim(spark, folder).groupBy("coin_id")
            .agg(F.sort_array(F.collect_list("asset_key")).alias("keys"))
            .withColumn("key_count", F.size("keys").cast("long"))
            .where(F.col("key_count") >= 2))


def fact_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fact cells loaded more than once, with the first and last insert time."""
    return (snapshot_fact(spark, folder).groupBy("date_key", "asset_key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("insert_ts").alias("first_insert_ts"),
        F.max("insert_ts").alias("last_insert_ts")).where(F.col("rows") >= 2))


def integrity_problems(fact: DataFrame, assets: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per fact row and problem: unknown asset key, unknown date key,
    or a date key whose date differs from the snapshot date."""
    a = assets.select("asset_key").distinct().withColumn("_a", F.lit(True))
    d = dates.select("date_key", F.col("date").alias("_date")).dropDuplicates(["date_key"])
    j = fact.join(a, "asset_key", "left").join(F.broadcast(d), "date_key", "left")
    problems = F.filter(F.array(
        F.when(F.col("_a").isNull(), F.lit("asset")),
        F.when(F.col("_date").isNull(), F.lit("date")),
        F.when(F.col("_date").isNotNull() & ~F.col("_date").eqNullSafe(F.col("snapshot_date")),
               F.lit("date_mismatch"))), lambda p: p.isNotNull())
    return j.select("date_key", "asset_key", "snapshot_date", "insert_ts",
                    F.explode(problems).alias("problem"))


def fact_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose keys do not resolve or whose date key disagrees with the date."""
    return integrity_problems(snapshot_fact(spark, folder), asset_dim(spark, folder),
                              date_dim(spark, folder))


def market_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Market cap, volume, coins and days of the star by month, quarter and year, and in all."""
    fact = snapshot_fact(spark, folder).join(asset_dim(spark, folder).select("asset_key", "coin_id"), "asset_key")
    daily = arg_max(fact, ["coin_id", "snapshot_date"],
                    ["insert_ts", -F.col("asset_key"), "market_cap_usd", "volume_24h_usd"],
                    ["coin_id", "snapshot_date", "market_cap_usd", "volume_24h_usd"])
    periods = F.array(*[F.struct(F.lit(level).alias("level"), F.trunc("snapshot_date", level).alias("period_start"))
                        for level in ("month", "quarter", "year")],
                      F.struct(F.lit("all").alias("level"), F.lit(None).cast("date").alias("period_start")))
    valued = F.when(F.col("market_cap_usd").isNotNull(), F.col("snapshot_date"))
    return daily.select("*", F.inline(periods)).groupBy("level", "period_start").agg(
        F.countDistinct("snapshot_date").alias("days"), F.countDistinct("coin_id").alias("coins"),
        F.try_divide(F.sum("market_cap_usd"), F.countDistinct(valued)).alias("mean_market_cap"),
        F.sum("volume_24h_usd").alias("total_volume"))
