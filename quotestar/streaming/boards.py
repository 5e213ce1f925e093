"""A live top-N board per snapshot date, kept current as raw rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.selection import daily_rows, drop_repeats
from quotestar.operators.topn import top_n_by_market_cap
from quotestar.session import fresh_dir
from quotestar.sources.tables import MARKET_QUOTES
from quotestar.sources.writes import replace_dates
from quotestar.streaming.common import read_sink, run_to_end, stream_table, touched, write_batch

BOARD = ("snapshot_date date, position int, coin_id string, market_cap_usd double, price_usd double, "
         "market_cap_rank long")
BOARD_COLUMNS = ["snapshot_date", "position", "coin_id", "market_cap_usd", "price_usd", "market_cap_rank"]


def start_board(stream: DataFrame, root: str, n: int = 10):
    """Store arrived rows by snapshot date and batch; after every batch rebuild the
    boards of the dates it touched from all rows arrived for those dates. A
    late or back-dated file therefore updates its own date's board.

    A small index holds one row per (source_file, snapshot_date) and batch. It
    tells each file's latest copy, whatever dates that copy holds, and adds the
    dates of earlier copies, so a revised copy that drops a date takes its rows
    off that date's board for good.
    """
    spark = stream.sparkSession
    arrived, board, index = f"{root}/arrived", f"{root}/board", f"{root}/file_dates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, arrived, batch_id, ("snapshot_date",))
        write_batch(batch.groupBy("source_file", "snapshot_date").agg(F.max("landed_at").alias("landed_at")),
                    index, batch_id)
        files = read_sink(spark, index, "source_file string, snapshot_date date, landed_at timestamp, batch_id long")
        new = files.where(F.col("batch_id") == batch_id).select("source_file").distinct()
        days = touched(files.join(new, "source_file", "left_semi"), "snapshot_date")
        if not days:
            return
        rows = spark.read.parquet(arrived).where(F.col("snapshot_date").isin(days)).drop("batch_id")
        latest = files.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
        current = drop_repeats(rows.join(latest, ["source_file", "landed_at"], "left_semi"))
        top = top_n_by_market_cap(daily_rows(current), n).withColumn("position", F.col("position").cast("int"))
        replace_dates(top.select(*BOARD_COLUMNS), board, "snapshot_date", days)

    return run_to_end(stream, handle, f"{root}/checkpoint")


def live_top_n_board(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each snapshot date's top 10, maintained while raw rows stream in."""
    root = fresh_dir(spark, "live-board")
    start_board(stream_table(spark, folder, MARKET_QUOTES), root, n)
    return read_sink(spark, f"{root}/board", BOARD).select(*BOARD_COLUMNS)
