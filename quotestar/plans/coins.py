"""Reports on single coins for investors: an overview, listing cohorts and market risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.selection import current_rows, daily_rows
from quotestar.operators.order_stats import group_median
from quotestar.plans.history import by_day
from quotestar.sources.tables import asset_dim, quotes

CHANGE_DAYS = (1, 7, 30, 365)
LEAST_DAYS = 10


def overview(daily: DataFrame) -> DataFrame:
    """Each coin's latest values, its changes over several periods, its record high and its last week.

    A day without a price has that of the day before; rows without a price count as
    missing. Only daily rows are kept, each with the days for which it stands.
    """
    rows = daily.where("price_usd is not null").withColumns({
        "_until": F.coalesce(F.date_sub(F.lead("snapshot_date").over(by_day()), 1), "snapshot_date"),
        "_last": F.max("snapshot_date").over(by_day().rowsBetween(-2**63, 2**63 - 1))})

    def price(days: int) -> Column:
        day = F.date_sub("_last", days)
        return F.max(F.when(day.between(F.col("snapshot_date"), F.col("_until")), F.col("price_usd")))

    def change(since: Column) -> Column:
        return F.when(since > 0, (F.col("latest.price_usd") / since - 1) * 100)

    coins = rows.groupBy("coin_id").agg(
        F.max(F.struct("snapshot_date", "symbol", "name", "price_usd", "market_cap_usd")).alias("latest"),
        F.max(F.struct("price_usd", (-F.unix_date("snapshot_date")).alias("day"))).alias("high"),
        *[price(d).alias(f"_{d}") for d in CHANGE_DAYS], F.array(*[price(d) for d in range(6, -1, -1)]).alias("week"))
    return coins.select(
        "coin_id", "latest.symbol", "latest.name", F.col("latest.snapshot_date").alias("last_date"), "latest.price_usd",
        "latest.market_cap_usd", *[change(F.col(f"_{d}")).alias(f"change_{d}d") for d in CHANGE_DAYS],
        F.col("high.price_usd").alias("high_price"), F.date_from_unix_date(-F.col("high.day")).alias("high_date"),
        change(F.col("high.price_usd")).alias("from_high"), F.array_compact("week").alias("week_prices"))


def coin_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The overview of every coin of the current raw zone."""
    return overview(daily_rows(current_rows(quotes(spark, folder))))


def cohorts(daily: DataFrame, known: DataFrame) -> DataFrame:
    """Per listing month and later month: coins listed, coins still observed, and their median return since listing."""
    rows = daily.where("price_usd > 0").join(known.select("coin_id"), "coin_id", "left_anti").withColumn(
        "month", F.trunc("snapshot_date", "month"))
    listed = rows.groupBy("coin_id").agg(F.min(F.struct("snapshot_date", "price_usd")).alias("first")).select(
        "coin_id", F.trunc("first.snapshot_date", "month").alias("cohort"), F.col("first.price_usd").alias("_start"))
    returns = (rows.groupBy("coin_id", "month").agg(F.max(F.struct("snapshot_date", "price_usd"))["price_usd"].alias("_end"))
               .join(listed, "coin_id").select("cohort", "month", (F.col("_end") / F.col("_start") - 1).alias("_return")))
    active = returns.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    months = F.sequence("cohort", F.lit(rows.agg(F.max("month")).first()[0]).cast("date"), F.expr("interval 1 month"))
    grid = listed.groupBy("cohort").agg(F.count(F.lit(1)).alias("listed")).withColumn("month", F.explode(months))
    return (grid.join(active, ["cohort", "month"], "left")
            .join(group_median(returns, ["cohort", "month"], "_return", "median_return"), ["cohort", "month"], "left")
            .select("cohort", "month", F.months_between("month", "cohort").cast("int").alias("age"), "listed",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"), "median_return"))


def listing_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """The cohorts of coins that the asset dimension does not know."""
    return cohorts(daily_rows(current_rows(quotes(spark, folder))), asset_dim(spark, folder))


def market_beta(daily: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """How each coin's daily log returns follow those of the whole market, by least squares.

    The market's return compares the total market cap of the coins seen on both days.
    """
    before = F.lag(F.struct("snapshot_date", "price_usd", "market_cap_usd")).over(by_day())
    moves = daily.withColumn("_b", before).where(F.datediff("snapshot_date", "_b.snapshot_date") == 1)
    market = moves.where("market_cap_usd > 0 and _b.market_cap_usd > 0").groupBy("snapshot_date").agg(
        F.log(F.sum("market_cap_usd") / F.sum("_b.market_cap_usd")).alias("x"))
    coins = moves.where("price_usd > 0 and _b.price_usd > 0").select(
        "coin_id", "snapshot_date", F.log(F.col("price_usd") / F.col("_b.price_usd")).alias("y"))
    joined = coins.join(F.broadcast(market), "snapshot_date")  # one row per date
    fitted = joined.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("y", "x").alias("beta"), F.regr_intercept("y", "x").alias("alpha"),
        F.when(F.min("y") < F.max("y"), F.regr_r2("y", "x")).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("_varies"))
    return fitted.where((F.col("days") >= least_days) & F.col("_varies")).drop("_varies")


def coin_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Beta, alpha and explained share of every coin with enough daily returns."""
    return market_beta(daily_rows(current_rows(quotes(spark, folder))))
