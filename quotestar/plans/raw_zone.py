"""Reports over the raw zone (``market_quotes``): current rows, daily snapshots,
data quality and market movement.

Every job reads the whole table; the heavy steps are map-side-combined
aggregations and equi-joins on (coin_id, snapshot_date), so a coin or a file
holding a large share of the rows does not serialise the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.functions.calendar import hours_since_midnight
from quotestar.functions.selection import (current_rows, daily_rows, is_page_file,
                                           latest_copies, drop_repeats)
from quotestar.operators.series import previous_day
from quotestar.operators.topn import top_n_by_market_cap, top_n_per_group
from quotestar.sources.tables import asset_dim, quotes

RAW_COLUMNS = ["source_file", "line_no", "coin_id", "symbol", "name", "price_usd",
               "price_change_percentage_24h", "market_cap_usd", "volume_24h_usd",
               "market_cap_rank", "snapshot_date", "landed_at"]


def raw_zone_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current content of the raw zone: each file's latest copy, each line once."""
    return current_rows(quotes(spark, folder)).select(*RAW_COLUMNS)


def daily_top_n_rows(q: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` daily rows per snapshot date from the current raw zone."""
    daily = daily_rows(current_rows(q))
    return top_n_by_market_cap(daily, n)


def daily_top_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten largest coins of every snapshot date, one observation per coin and day."""
    top = daily_top_n_rows(quotes(spark, folder), n)
    return top.select("snapshot_date", F.col("position").cast("int"), "coin_id",
                      "market_cap_usd", "price_usd", "market_cap_rank")


def asset_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last snapshot date, days and rows of every coin, and whether the
    asset dimension knows it."""
    q = quotes(spark, folder).where(F.col("coin_id").isNotNull())
    seen = q.groupBy("coin_id").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.countDistinct("snapshot_date").cast("long").alias("days"),
        F.count(F.lit(1)).alias("rows"))
    known = asset_dim(spark, folder).select("coin_id").distinct().withColumn("_k", F.lit(True))
    return (seen.join(known, "coin_id", "left")
            .select("coin_id", "first_seen", "last_seen", "days", "rows",
                    F.coalesce("_k", F.lit(False)).alias("in_asset_dim")))


def asset_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every (symbol, name) spelling of coins staged under more than one."""
    q = quotes(spark, folder).where(F.col("coin_id").isNotNull())
    spellings = q.groupBy("coin_id", "symbol", "name").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"))
    multi = spellings.groupBy("coin_id").count().where(F.col("count") >= 2).select("coin_id")
    return spellings.join(multi, "coin_id", "left_semi").select(
        "coin_id", "symbol", "name", "first_seen", "last_seen", "rows")


def coin_symbol_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker symbols (trimmed, lower-cased) used by two or more coins."""
    q = quotes(spark, folder).where(F.col("coin_id").isNotNull() & F.col("symbol").isNotNull())
    pairs = q.select(F.lower(F.trim("symbol")).alias("symbol_key"), "coin_id").distinct()
    return (pairs.groupBy("symbol_key")
            .agg(F.sort_array(F.collect_list("coin_id")).alias("coins"))
            .withColumn("coin_count", F.size("coins").cast("long"))
            .where(F.col("coin_count") >= 2))


def late_arrival_report(spark: SparkSession, folder: str, late_hours: float = 48.0) -> DataFrame:
    """Per snapshot date: rows, rows landed more than ``late_hours`` after the
    day began, and the greatest delay in hours."""
    q = quotes(spark, folder).withColumn("_delay", hours_since_midnight("landed_at", "snapshot_date"))
    return q.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_hours, 1)).alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days in the raw zone's date range without a page snapshot, with watch rows."""
    q = quotes(spark, folder)
    per_day = q.groupBy("snapshot_date").agg(
        F.count(F.when(is_page_file(), 1)).alias("page_rows"),
        F.count(F.when(~is_page_file(), 1)).alias("watch_rows"))
    # The calendar between the first and last date: bounded by the span in days.
    span = q.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    joined = days.join(per_day, days.missing_date == per_day.snapshot_date, "left")
    return joined.where(F.coalesce("page_rows", F.lit(0)) == 0).select(
        "missing_date", F.coalesce("watch_rows", F.lit(0)).cast("long").alias("watch_rows"))


def rank_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Page-file rows whose copied rank differs from their market-cap position in the file."""
    pages = drop_repeats(latest_copies(quotes(spark, folder).where(is_page_file())))
    w = Window.partitionBy("source_file").orderBy(
        F.col("market_cap_usd").desc_nulls_last(), F.col("coin_id").asc_nulls_last(), "line_no")
    ranked = pages.withColumn("computed_rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("market_cap_rank").isNull()
                        | (F.col("market_cap_rank") != F.col("computed_rank"))).select(
        "source_file", "line_no", "coin_id", "market_cap_rank", "computed_rank")


VALUE_COLUMNS = ["coin_id", "symbol", "name", "price_usd", "price_change_percentage_24h",
                 "market_cap_usd", "volume_24h_usd", "market_cap_rank", "snapshot_date"]


def superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files landed more than once, with lines the latest copy changed."""
    q = quotes(spark, folder)
    copies = q.select("source_file", "landed_at").distinct()
    w = Window.partitionBy("source_file").orderBy(F.col("landed_at").desc())
    ranked = copies.withColumn("_r", F.row_number().over(w))
    summary = ranked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).where(F.col("copies") >= 2)
    last_two = ranked.where(F.col("_r") <= 2).join(summary.select("source_file"), "source_file", "left_semi")
    lines = drop_repeats(q.join(last_two, ["source_file", "landed_at"]))
    new = lines.where(F.col("_r") == 1).select("source_file", "line_no",
                                               F.struct(*VALUE_COLUMNS).alias("v_new"))
    old = lines.where(F.col("_r") == 2).select("source_file", "line_no",
                                               F.struct(*VALUE_COLUMNS).alias("v_old"))
    both = new.join(old, ["source_file", "line_no"], "full_outer")
    changed = both.where(~F.col("v_new").eqNullSafe(F.col("v_old"))).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("changed_lines"))
    return (summary.join(changed, "source_file", "left")
            .select("source_file", "copies", "first_landed_at", "last_landed_at",
                    F.coalesce("changed_lines", F.lit(0)).cast("long").alias("changed_lines")))


def stage_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: rows, exact repeats, superseded rows and nulls in the load's columns."""
    q = quotes(spark, folder)
    latest = q.groupBy("source_file").agg(F.max("landed_at").alias("_latest"))
    marked = q.join(latest, "source_file").withColumn(
        "_superseded", (F.col("landed_at") < F.col("_latest")).cast("long"))
    # Identical rows collapse into one group with their multiplicity.
    groups = marked.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"),
                                              F.first("_superseded").alias("_sup"))
    return groups.groupBy("snapshot_date").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats"),
        F.sum(F.col("_n") * F.col("_sup")).alias("superseded_rows"),
        F.sum(F.when(F.col("coin_id").isNull(), F.col("_n")).otherwise(0)).alias("null_coin_id"),
        F.sum(F.when(F.col("price_usd").isNull(), F.col("_n")).otherwise(0)).alias("null_price"),
        F.sum(F.when(F.col("market_cap_usd").isNull(), F.col("_n")).otherwise(0)).alias("null_market_cap"),
        F.sum(F.when(F.col("volume_24h_usd").isNull(), F.col("_n")).otherwise(0)).alias("null_volume"),
        F.sum(F.when(F.col("market_cap_rank").isNull(), F.col("_n")).otherwise(0)).alias("null_rank"),
    ).select("snapshot_date", *[F.col(c).cast("long") for c in [
        "rows", "exact_repeats", "superseded_rows", "null_coin_id", "null_price",
        "null_market_cap", "null_volume", "null_rank"]])


def daily_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low, close and count of prices per coin and snapshot date."""
    cur = current_rows(quotes(spark, folder)).where(
        F.col("coin_id").isNotNull() & F.col("price_usd").isNotNull())
    order = F.struct("landed_at", "source_file", "line_no", "price_usd")
    return cur.groupBy("coin_id", "snapshot_date").agg(
        F.min(order)["price_usd"].alias("open_price"), F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"), F.max(order)["price_usd"].alias("close_price"),
        F.count(F.lit(1)).alias("observations"))


def daily_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return daily_rows(current_rows(quotes(spark, folder)))


def change_24h_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The copied 24-hour change against the change recomputed from consecutive days."""
    daily = daily_from_folder(spark, folder).where(F.col("price_usd").isNotNull())
    prev = previous_day(daily.where(F.col("price_usd") > 0), ["price_usd"], {"price_usd": "prev_price"})
    j = daily.join(prev, ["coin_id", "snapshot_date"])
    computed = F.lit(100.0) * (F.col("price_usd") - F.col("prev_price")) / F.col("prev_price")
    return j.select("coin_id", "snapshot_date", "prev_price", "price_usd",
                    F.col("price_change_percentage_24h").alias("reported_change"),
                    computed.alias("computed_change")).withColumn(
        "difference", F.col("reported_change") - F.col("computed_change"))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: coins that rose, fell, held or lack a 24-hour change."""
    c = F.col("price_change_percentage_24h")
    return daily_from_folder(spark, folder).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("coins"), F.count(F.when(c > 0, 1)).alias("advancers"),
        F.count(F.when(c < 0, 1)).alias("decliners"), F.count(F.when(c == 0, 1)).alias("unchanged"),
        F.count(F.when(c.isNull(), 1)).alias("unknown"))


def top_n_churn(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Coins entering and leaving the daily top 10 against the previous snapshot date."""
    top = daily_top_n_rows(quotes(spark, folder), n).select("snapshot_date", "coin_id")
    # One row per snapshot date: bounded by the calendar, so one ordered window suffices.
    dates = top.select("snapshot_date").distinct()
    prev = dates.withColumn("previous_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    prev = prev.where(F.col("previous_date").isNotNull())
    cur = top.join(F.broadcast(prev), "snapshot_date")
    before = top.withColumnRenamed("snapshot_date", "previous_date").join(F.broadcast(prev), "previous_date")
    cur = cur.withColumn("_in_cur", F.lit(True))
    before = before.withColumn("_in_prev", F.lit(True))
    both = cur.join(before, ["snapshot_date", "previous_date", "coin_id"], "full_outer")
    return both.where(F.col("_in_cur").isNull() | F.col("_in_prev").isNull()).select(
        "snapshot_date", "previous_date", "coin_id",
        F.when(F.col("_in_prev").isNull(), "enter").otherwise("exit").alias("change"))


def rank_movers(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The five coins per snapshot date whose copied rank improved most since the day before."""
    daily = daily_from_folder(spark, folder).where(F.col("market_cap_rank").isNotNull())
    prev = previous_day(daily, ["market_cap_rank"], {"market_cap_rank": "previous_rank"})
    moves = (daily.join(prev, ["coin_id", "snapshot_date"])
             .withColumn("move", F.col("previous_rank") - F.col("market_cap_rank"))
             .where(F.col("move") > 0))
    top = top_n_per_group(moves, ["snapshot_date"], [F.col("move").desc(), F.col("coin_id").asc()], n)
    return top.select("snapshot_date", F.col("position").cast("int"), "coin_id",
                      "previous_rank", "market_cap_rank", "move")
