"""Jobs over the landed CSV files of the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.selection import arg_max, current_rows
from quotestar.session import fresh_dir, freeze
from quotestar.sources import csvfiles
from quotestar.sources.tables import quotes, snapshot_files
from quotestar.warehouse import Warehouse


def validated_files(spark: SparkSession, folder: str) -> DataFrame:
    return csvfiles.with_validation(snapshot_files(spark, folder))


def snapshot_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every landed CSV copy would load, and why not."""
    v = validated_files(spark, folder)
    return v.select("file_id", "path", "data_rows", "problem",
                    F.col("problem").isNull().alias("valid"))


def csv_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """The type a loader with type detection would give each header column of each copy."""
    return csvfiles.infer_column_types(validated_files(spark, folder))


def csv_autodetect_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed copy with detected column types, whatever its header.

    The records are appended to tables with one typed column per header column.
    Returned is each field with its record, position, column name and type.
    """
    typed = freeze(csvfiles.with_column_types(validated_files(spark, folder)).select("file_id", "_columns", "_records"))
    csvfiles.append_detected_tables(typed, fresh_dir(spark, "detected"))
    return csvfiles.detected_values(typed)


def raw_zone_daily_counts(spark: SparkSession, folder: str, view: str = "raw_snapshot_files") -> DataFrame:
    """Files, copies, valid latest copies, records and coins per path date.

    The landed files are exposed as a temporary view and queried in place.
    """
    v = validated_files(spark, folder)
    v.createOrReplaceTempView(view)
    latest = arg_max(spark.table(view), ["path"], ["landed_at", "file_id"],
                     ["path", "dt", "problem", "_records"])
    valid = latest.where(F.col("problem").isNull())
    per_dt = spark.table(view).groupBy("dt").agg(
        F.countDistinct("path").cast("long").alias("paths"), F.count(F.lit(1)).alias("copies"))
    recs = valid.select("dt", F.explode("_records").alias("_r"))
    coins = recs.groupBy("dt").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.countDistinct(F.try_element_at("_r", F.lit(1))).cast("long").alias("coins"))
    vp = valid.groupBy("dt").agg(F.count(F.lit(1)).alias("valid_paths"))
    return (per_dt.join(vp, "dt", "left").join(coins, "dt", "left")
            .select("dt", "paths", "copies",
                    F.coalesce("valid_paths", F.lit(0)).cast("long").alias("valid_paths"),
                    F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
                    F.coalesce("coins", F.lit(0)).cast("long").alias("coins")))


def raw_files_stage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append every landed CSV copy that parses to the date-partitioned stage.

    No deduplication: a path landed twice contributes both copies, and rows
    without a coin_id are appended too. A copy with a wrong header or an
    unparsable value appends nothing and is listed by ``rejected_files``.
    """
    v = validated_files(spark, folder)
    ok = v.where(F.col("problem").isNull() | (F.col("problem") == "coin_id"))
    rows = csvfiles.typed_rows(ok, ("file_id",))
    wh = Warehouse(spark, fresh_dir(spark, "raw-stage"))
    wh.report("rejected_files", v.where(F.col("problem").isin("header", "value")).select("file_id", "path", "problem"))
    wh.stage(rows, mode="append")
    return rows


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed copies a strict load rejects, with the reason."""
    v = validated_files(spark, folder)
    return v.where(F.col("problem").isin("header", "value")).select("file_id", "path", "problem")


def stage_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current raw zone as one headed CSV per snapshot date and read it back."""
    root = fresh_dir(spark, "csv-export")
    csvfiles.write_snapshot_csv(current_rows(quotes(spark, folder)), root)
    return csvfiles.read_snapshot_csv(spark, root)
