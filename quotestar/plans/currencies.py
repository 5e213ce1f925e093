"""Market responses quoted in other currencies, converted to US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.selection import daily_rows, latest_copies
from quotestar.sources import payloads, tables


def in_usd(items: DataFrame, daily: DataFrame) -> DataFrame:
    """Convert the elements of market responses by each response's own exchange rate.

    No exchange rates are landed. The rate is the median, over a response's elements, of
    the quoted price divided by the coin's dollar price of that day (``daily``), so a few
    wrong prices do not move it. A response without a known coin has no rate
    and no dollar values.
    """
    usd = daily.select("coin_id", "snapshot_date", F.col("price_usd").alias("_usd"))
    ratio = F.when((F.col("price_usd") > 0) & (F.col("_usd") > 0), F.col("price_usd") / F.col("_usd"))
    # A response holds one page of coins, so its median needs no distributed sort.
    rates = (items.select("response_id", "coin_id", "snapshot_date", "price_usd")
             .join(usd, ["coin_id", "snapshot_date"]).groupBy("response_id").agg(F.median(ratio).alias("rate")))
    return items.join(rates, "response_id", "left").select(
        "response_id", "position", F.col("vs_currency").alias("currency"), "snapshot_date", "coin_id", "rate",
        *[(F.col(c) / F.col("rate")).alias(c) for c in ("price_usd", "market_cap_usd", "volume_24h_usd")])


def foreign_quotes_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of the usable responses in other currencies, in US dollars."""
    checked = payloads.check_market_responses(tables.responses(spark, folder))
    items = payloads.market_items(checked.where(F.col("currency") != "usd"))
    return in_usd(items, daily_rows(latest_copies(tables.quotes(spark, folder))))
