"""Incremental ingest of landed CSV files into the stage and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.selection import arg_max
from quotestar.plans.loads import kept_daily_rows
from quotestar.schemas import STAGE_COLUMNS, STAGE_SCHEMA
from quotestar.session import fresh_dir
from quotestar.sources import csvfiles
from quotestar.sources.tables import ASSET_DIM, DATE_DIM, SNAPSHOT_FILES, quotes, read_table
from quotestar.sources.writes import replace_dates
from quotestar.streaming.common import read_sink, run_to_end, stream_table, touched, write_batch
from quotestar.warehouse import Warehouse

INGEST_COLUMNS = ["file_id", *STAGE_COLUMNS]
ACCEPTED = "file_id long, path string, dt date, landed_at timestamp, batch_id long"


def start_ingest(stream: DataFrame, root: str, warehouse: Warehouse | None = None):
    """Validate each arriving copy; keep the records of every path's latest valid
    copy current; reload the snapshot dates each batch touched into the
    warehouse's stage, dimensions and fact (replacing those dates).

    Rejected copies are recorded in ``root/rejected`` with their reason.
    """
    spark = stream.sparkSession
    accepted, copies, rejected, current = (f"{root}/{name}" for name in ("accepted", "copies", "rejected", "current"))
    names = ("file_id", "path", "dt", "landed_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = csvfiles.with_validation(batch)
        write_batch(v.where(F.col("problem").isNotNull()).select(*names, "problem"), rejected, batch_id)
        good = v.where(F.col("problem").isNull())
        write_batch(good.select(*names), accepted, batch_id, ("dt",))
        write_batch(csvfiles.typed_rows(good, names), copies, batch_id, ("dt",))
        files = read_sink(spark, accepted, ACCEPTED)
        dts = touched(files.where(F.col("batch_id") == batch_id), "dt")
        if not dts:
            return
        # The latest copy of a path counts, also one without records.
        latest = arg_max(files.where(F.col("dt").isin(dts)), ["path"], ["landed_at", "file_id"], ["path", "file_id"])
        stored = read_sink(spark, copies, f"{ACCEPTED}, {STAGE_SCHEMA.toDDL()}").where(F.col("dt").isin(dts))
        now = stored.join(latest, ["path", "file_id"], "left_semi").select("dt", *INGEST_COLUMNS)
        everything = f"dt date, file_id long, {STAGE_SCHEMA.toDDL()}"
        before = read_sink(spark, current, everything).where(F.col("dt").isin(dts))
        dates = sorted(set(touched(now, "snapshot_date")) | set(touched(before, "snapshot_date")))
        replace_dates(now, current, "dt", dts)
        if warehouse is not None and dates:
            day_rows = read_sink(spark, current, everything).where(F.col("snapshot_date").isin(dates))
            warehouse.load(day_rows.select(*STAGE_COLUMNS), mode="replace", dates=dates)

    return run_to_end(stream, handle, f"{root}/checkpoint")


def incremental_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed CSV copies into stage and star; return the current records."""
    root = fresh_dir(spark, "ingest")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.seed(assets=read_table(spark, folder, ASSET_DIM), dates=read_table(spark, folder, DATE_DIM))
    start_ingest(stream_table(spark, folder, SNAPSHOT_FILES), root, wh)
    return read_sink(spark, f"{root}/current", f"file_id long, {STAGE_SCHEMA.toDDL()}").select(*INGEST_COLUMNS)


def raw_zone_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    """The date ``dt`` of each CSV file of the raw zone, as files land, those without records included."""
    # A replaced file for a date may vanish before a replayed batch reads it.
    return (spark.readStream.format("binaryFile").option("pathGlobFilter", "*.csv").option("ignoreMissingFiles", "true")
            .schema("path string, modificationTime timestamp, length long, content binary, dt date")
            .load(raw_root).select("dt"))


def start_raw_zone_ingest(spark: SparkSession, raw_root: str, warehouse: Warehouse, checkpoint: str):
    """Load whichever raw-zone dates received files since the last run.

    A batch only tells which dates changed; those dates' raw partitions are
    then read whole and loaded from the stage onward, replacing the dates. A
    date spread over several batches, or a replayed batch, therefore loads
    the same rows. The stream never writes to the raw zone.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = touched(batch, "dt")
        if not days:
            return
        raw = csvfiles.read_snapshot_csv(spark, raw_root, dates=days)
        warehouse.load(raw.where(F.col("coin_id").isNotNull()), mode="replace", dates=days)

    return run_to_end(raw_zone_stream(spark, raw_root), handle, checkpoint)


def raw_zone_stream_load(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Land the daily top-10 snapshots of the current raw zone as CSV, then load
    the landed files into a warehouse with the raw-zone stream; returns the
    fact rows loaded."""
    root = fresh_dir(spark, "raw-stream")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.seed(assets=read_table(spark, folder, ASSET_DIM), dates=read_table(spark, folder, DATE_DIM))
    wh.land(kept_daily_rows(quotes(spark, folder), n))
    start_raw_zone_ingest(spark, wh.raw_root, wh, f"{root}/checkpoint")
    return wh.facts()
