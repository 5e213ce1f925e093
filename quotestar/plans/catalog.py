"""The warehouse's tables under SQL names, for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.plans.loads import existing_warehouse, stage_of_quotes
from quotestar.schemas import REQUIRED
from quotestar.sources.tables import quotes
from quotestar.warehouse import PARTITIONED, SCHEMAS, Warehouse

NAMESPACE = "crypto_dw"
# Warehouse table -> SQL name.
SQL_NAMES = {"stage": "crypto_raw_stage", "asset_dim": "crypto_asset_dim", "date_dim": "date_dim",
             "fact": "crypto_market_snapshot_fact"}


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def publish(wh: Warehouse, namespace: str = NAMESPACE, replace: bool = False) -> None:
    """Make the four tables of ``wh`` available to SQL as ``namespace.<name>``.

    The tables stay where the warehouse keeps them; absent ones are created empty.
    A name already published for ``wh`` stays as it is. One that stands for another
    warehouse's folder is an error, or with ``replace`` pointed to this one; the
    other folder keeps its rows. A name that holds rows of its own is always an
    error. SQL inserts that leave out ``insert_ts`` get the current time.
    """
    spark = wh.spark
    wh.create()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for table, short in SQL_NAMES.items():
        name = f"{namespace}.{short}"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not a published warehouse table")
            if _location(spark, name).removeprefix("file:") == wh.path(table).removeprefix("file:"):
                continue
            if not replace:
                raise ValueError(f"{name} is published for another warehouse")
            spark.sql(f"DROP TABLE {name}")
        split = f"PARTITIONED BY ({PARTITIONED[table]})" if table in PARTITIONED else ""
        columns = SCHEMAS[table].toDDL().replace("insert_ts TIMESTAMP", "insert_ts TIMESTAMP DEFAULT current_timestamp()")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {split} LOCATION '{wh.path(table)}'")
        if split:
            spark.sql(f"MSCK REPAIR TABLE {name}")


def describe(spark: SparkSession, table: str, namespace: str = NAMESPACE) -> DataFrame:
    """Type, role, rows and nulls of every column of a published table, read by its name."""
    rows = spark.table(f"{namespace}.{SQL_NAMES[table]}")
    required = REQUIRED[table] if table != "stage" else []
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in rows.columns])
    columns = F.array(*[F.struct(
        F.lit(SQL_NAMES[table]).alias("table_name"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("column_type"), F.lit(f.name in required).alias("required"),
        F.lit(PARTITIONED.get(table) == f.name).alias("is_partition"), F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col(f.name)).alias("nulls")) for f in rows.schema.fields])
    return counts.select(F.inline(columns))


def warehouse_sql_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish stage, dimensions and fact as SQL tables and describe their columns."""
    wh = existing_warehouse(spark, folder, "published", fact=True)
    wh.stage(stage_of_quotes(quotes(spark, folder)))
    publish(wh, replace=True)
    return reduce(DataFrame.unionByName, [describe(spark, table) for table in SQL_NAMES])
