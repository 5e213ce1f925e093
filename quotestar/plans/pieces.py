"""Single steps of the daily load, each runnable on its own over the given tables:
snapshot CSV writing and reading, landing, table creation, required-column
checks, distinct assets and dates, the highest keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.calendar import calendar_columns
from quotestar.operators.dimensions import first_spellings
from quotestar.plans.loads import kept_daily_rows
from quotestar.schemas import REQUIRED, STAGE_COLUMNS
from quotestar.session import fresh_dir, freeze
from quotestar.sources import csvfiles, tables
from quotestar.warehouse import Warehouse


def snapshot_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily top-10 snapshots as headed nine-column CSV and read them back."""
    root = fresh_dir(spark, "snapshot-csv")
    csvfiles.write_snapshot_csv(kept_daily_rows(tables.quotes(spark, folder)), root)
    return csvfiles.read_snapshot_csv(spark, root)


def raw_zone_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land the daily snapshots twice; the second landing replaces each date's file.

    Returns, per date, the landed rows and files after both landings, which
    equal one landing.
    """
    wh = Warehouse(spark, fresh_dir(spark, "land"))
    rows = freeze(kept_daily_rows(tables.quotes(spark, folder)))
    wh.land(rows)
    wh.land(rows)
    landed = spark.read.options(**csvfiles.CSV_READ_OPTIONS).schema(
        "coin_id string, symbol string, name string, price_usd double, price_change_percentage_24h double, "
        "market_cap_usd double, volume_24h_usd double, market_cap_rank bigint, snapshot_date date, dt date"
    ).csv(wh.raw_root).withColumn("file", F.input_file_name())
    return landed.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"),
                                    F.countDistinct("file").cast("long").alias("files"))


def snapshot_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed snapshot CSV strictly with the stage schema."""
    wh = Warehouse(spark, fresh_dir(spark, "csv-scan"))
    wh.land(kept_daily_rows(tables.quotes(spark, folder)))
    return wh.read_raw()


def star_schema_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four warehouse tables, seed them with the existing state, and
    report each table's rows."""
    wh = Warehouse(spark, fresh_dir(spark, "create"))
    wh.create()
    wh.seed(assets=tables.asset_dim(spark, folder), dates=tables.date_dim(spark, folder),
            fact=tables.snapshot_fact(spark, folder))
    counts = [wh.read(t).agg(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows"))
              for t in ("stage", "asset_dim", "date_dim", "fact")]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in the columns each warehouse table requires, for the existing tables
    and the raw zone as it would be staged."""
    checks = {
        "asset_dim": (tables.asset_dim(spark, folder), REQUIRED["asset_dim"]),
        "date_dim": (tables.date_dim(spark, folder), REQUIRED["date_dim"]),
        "fact": (tables.snapshot_fact(spark, folder), REQUIRED["fact"]),
        "stage": (tables.quotes(spark, folder), REQUIRED["stage"]),
    }
    parts = []
    for table, (df, cols) in checks.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).alias("nulls"))
            for c in cols]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged coin with its first-seen date and first spelling."""
    return first_spellings(tables.quotes(spark, folder).select(*STAGE_COLUMNS))


def distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged snapshot date with its row count."""
    return tables.quotes(spark, folder).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))


def max_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """The highest asset and date keys, 0 for an empty dimension."""
    a = tables.asset_dim(spark, folder).agg(F.coalesce(F.max("asset_key"), F.lit(0)).cast("long").alias("max_asset_key"))
    d = tables.date_dim(spark, folder).agg(F.coalesce(F.max("date_key"), F.lit(0)).cast("long").alias("max_date_key"))
    both = a.unionByName(d, allowMissingColumns=True)
    return both.agg(F.max("max_asset_key").alias("max_asset_key"), F.max("max_date_key").alias("max_date_key"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every staged date and every existing dimension date."""
    dates = (tables.quotes(spark, folder).select(F.col("snapshot_date").alias("date"))
             .unionByName(tables.date_dim(spark, folder).select("date")).distinct())
    return dates.withColumns(calendar_columns("date"))
