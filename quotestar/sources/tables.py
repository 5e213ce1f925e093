"""Read the landed inputs and existing warehouse tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a folder of landed data and warehouse state holds, one Parquet file each.
MARKET_QUOTES = "market_quotes"
MARKET_RESPONSES = "market_responses"
SNAPSHOT_FILES = "snapshot_files"
METADATA_RESPONSES = "metadata_responses"
ASSET_DIM = "asset_dim"
DATE_DIM = "date_dim"
SNAPSHOT_FACT = "snapshot_fact"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One given table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(table_path(folder, name))


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MARKET_QUOTES)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MARKET_RESPONSES)


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOT_FILES)


def metadata(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METADATA_RESPONSES)


def asset_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ASSET_DIM)


def date_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DATE_DIM)


def snapshot_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOT_FACT)
