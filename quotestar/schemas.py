"""Schemas of the warehouse tables and of the landed inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine snapshot columns, in the order of the landed CSV header and the stage.
STAGE_COLUMNS = [
    "coin_id", "symbol", "name", "price_usd", "price_change_percentage_24h",
    "market_cap_usd", "volume_24h_usd", "market_cap_rank", "snapshot_date",
]

STAGE_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("volume_24h_usd", T.DoubleType()),
    T.StructField("market_cap_rank", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])

MEASURES = ["price_usd", "price_change_percentage_24h", "market_cap_usd", "volume_24h_usd"]
NUMERIC_STAGE_COLUMNS = MEASURES + ["market_cap_rank"]

ASSET_COLUMNS = ["asset_key", "coin_id", "symbol", "name", "category", "launch_date"]
ASSET_SCHEMA = T.StructType([
    T.StructField("asset_key", T.LongType(), False),
    T.StructField("coin_id", T.StringType(), False),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("insert_ts", T.TimestampType()),
])

DATE_COLUMNS = ["date_key", "date", "year", "quarter", "month", "day", "day_of_week",
                "week", "is_weekend"]
DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.LongType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("year", T.LongType()),
    T.StructField("quarter", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("day", T.LongType()),
    T.StructField("day_of_week", T.LongType()),
    T.StructField("week", T.LongType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("insert_ts", T.TimestampType()),
])

FACT_COLUMNS = ["date_key", "asset_key", "price_usd", "price_change_percentage_24h",
                "market_cap_usd", "volume_24h_usd", "market_cap_rank", "snapshot_date"]
FACT_SCHEMA = T.StructType([
    T.StructField("date_key", T.LongType(), False),
    T.StructField("asset_key", T.LongType(), False),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("volume_24h_usd", T.DoubleType()),
    T.StructField("market_cap_rank", T.LongType()),
    T.StructField("snapshot_date", T.DateType(), False),
    T.StructField("insert_ts", T.TimestampType()),
])

# Columns each table must never hold null in; checked before every write.
REQUIRED = {
    "asset_dim": ["asset_key", "coin_id"],
    "date_dim": ["date_key", "date"],
    "fact": ["date_key", "asset_key", "snapshot_date"],
    "stage": ["coin_id", "snapshot_date"],
}

# Keys of one market-list element as the API sends them, with their JSON types.
MARKET_ITEM_STRING_KEYS = ["id", "symbol", "name"]
MARKET_ITEM_NUMBER_KEYS = ["current_price", "price_change_percentage_24h", "market_cap",
                           "total_volume"]
MARKET_ITEM_INTEGER_KEYS = ["market_cap_rank"]

MARKET_ITEM_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in MARKET_ITEM_STRING_KEYS]
    + [T.StructField(k, T.DoubleType()) for k in MARKET_ITEM_NUMBER_KEYS]
    + [T.StructField(k, T.LongType()) for k in MARKET_ITEM_INTEGER_KEYS]
)

# API key -> stage column.
MARKET_FIELD_MAP = [
    ("id", "coin_id"),
    ("symbol", "symbol"),
    ("name", "name"),
    ("current_price", "price_usd"),
    ("price_change_percentage_24h", "price_change_percentage_24h"),
    ("market_cap", "market_cap_usd"),
    ("total_volume", "volume_24h_usd"),
    ("market_cap_rank", "market_cap_rank"),
]

METADATA_SCHEMA = T.StructType([
    T.StructField("genesis_date", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])
