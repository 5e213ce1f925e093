"""Streaming monitors over arriving raw rows and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.functions.calendar import utc_date, utc_hour
from quotestar.functions.selection import arg_max
from quotestar.operators.series import lag_in_arrival_order
from quotestar.session import fresh_dir
from quotestar.sources import payloads
from quotestar.sources.tables import ASSET_DIM, MARKET_QUOTES, MARKET_RESPONSES, read_table
from quotestar.sources.writes import replace_dates
from quotestar.streaming.common import (read_sink, run_to_end, stream_table, touched,
                                        write_batch)


# -- hourly price windows ------------------------------------------------------
_WINDOW = "coin_id string, window_start timestamp, rows long, priced long, min_price double, max_price double"
WINDOW_PARTS = f"{_WINDOW}, total double, batch_id long"
WINDOWS = f"{_WINDOW}, avg_price double, batch_id long"


def window_parts(rows: DataFrame) -> DataFrame:
    """What ``rows`` add to each coin's one-hour window of landing time."""
    timed = rows.where(F.col("coin_id").isNotNull() & F.col("landed_at").isNotNull())
    return timed.groupBy("coin_id", utc_hour("landed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("price_usd").alias("priced"),
        F.min("price_usd").alias("min_price"), F.max("price_usd").alias("max_price"),
        F.sum("price_usd").alias("total"))


def merged_windows(parts: DataFrame) -> DataFrame:
    """Per coin and window: rows, priced rows and min, max and mean price, null without prices."""
    return parts.groupBy("coin_id", "window_start").agg(
        F.sum("rows").alias("rows"), F.sum("priced").alias("priced"),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        (F.sum("total") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_price"))


def start_hourly_windows(stream: DataFrame, root: str):
    """Emit each hour's windows once a row of a later hour has arrived, and again if a late row changes the hour.

    What every batch adds to its hours is kept in a table, not in the stream's
    state, and only hours that a batch closes or changes are read again. A
    replayed batch overwrites its own rows in both tables, so nothing counts twice.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(window_parts(batch).sortWithinPartitions("window_start"), f"{root}/parts", batch_id)
        parts = read_sink(spark, f"{root}/parts", WINDOW_PARTS).where(F.col("batch_id") <= batch_id)
        own, second = F.col("batch_id") == batch_id, F.unix_timestamp("window_start")
        newest, before = parts.agg(F.max(second), F.max(F.when(~own, second))).first()
        if newest is None:
            return
        # The newest hour is still open; the one that was newest before may be closed now.
        due = own if before is None else own | (F.col("window_start") == F.timestamp_seconds(F.lit(before)))
        closed = parts.where(F.col("window_start") < F.timestamp_seconds(F.lit(newest)))
        hours = F.broadcast(closed.where(due).select("window_start").distinct())  # a row per hour
        write_batch(merged_windows(closed.join(hours, "window_start")), f"{root}/windows", batch_id)

    return run_to_end(stream, handle, f"{root}/checkpoint")


def closed_windows(spark: SparkSession, root: str) -> DataFrame:
    """The windows of all closed hours, as last emitted."""
    keep = ["coin_id", "window_start", "rows", "priced", "min_price", "max_price", "avg_price"]
    return arg_max(read_sink(spark, f"{root}/windows", WINDOWS), ["coin_id", "window_start"], ["batch_id"], keep)


def all_windows(spark: SparkSession, root: str) -> DataFrame:
    """The closed windows and those of the newest hour as far as its rows have arrived."""
    parts = read_sink(spark, f"{root}/parts", WINDOW_PARTS)
    newest = F.broadcast(parts.agg(F.max("window_start").alias("window_start")))  # one row
    return closed_windows(spark, root).unionByName(merged_windows(parts.join(newest, "window_start")))


def hourly_price_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-coin price statistics in one-hour windows of landing time, streamed."""
    root = fresh_dir(spark, "hourly-windows")
    start_hourly_windows(stream_table(spark, folder, MARKET_QUOTES), root)
    return all_windows(spark, root)


# -- price jump alerts ---------------------------------------------------------
ORDER = ["landed_at", "source_file", "line_no"]
_PRICE = "source_file string, line_no int, landed_at timestamp, snapshot_date date, price_usd double"
PRICES = f"coin_id string, {_PRICE}, day date, batch_id long"
MOVES = f"coin_id string, {_PRICE}, prev_price double, day date, batch_id long"
DAY_ENDS = "coin_id string, opening struct<{0}>, closing struct<{0}>, day date, batch_id long".format(
    "landed_at timestamp, source_file string, line_no int, snapshot_date date, price_usd double")


def _jumps(moves: DataFrame, threshold: float) -> DataFrame:
    return moves.where(F.abs(F.col("price_usd") / F.col("prev_price") - 1) > threshold)


def start_price_jumps(stream: DataFrame, root: str, threshold: float = 0.1):
    """Keep the price moves of more than ``threshold`` between a coin's successive arrived rows current.

    Arrived prices are stored in order of landing day, so that one day is read
    without the others. After every batch the moves of the days it touched are worked
    out anew, so a late file also corrects the alerts around its rows; of each day, what
    the latest batch wrote counts. Each coin's first and last price of every day are
    kept as well: they give the moves from one day to the next (see ``price_jumps``).
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("coin_id").isNotNull() & (F.col("price_usd") > 0)).select(
            "coin_id", "source_file", "line_no", "landed_at", "snapshot_date", "price_usd",
            utc_date("landed_at").alias("day"))
        write_batch(rows.sortWithinPartitions("day"), f"{root}/prices", batch_id)
        days = touched(rows, "day")
        if not days:
            return
        stored = read_sink(spark, f"{root}/prices", PRICES).where(F.col("day").isin(days)).drop("batch_id")
        keyed = stored.withColumns({"_key": F.struct("coin_id", "day"), "_hour": utc_hour("landed_at")})
        moves = lag_in_arrival_order(keyed, "_key", ORDER, "price_usd", "_hour").where("_prev is not null")
        moves = moves.withColumnRenamed("_prev", "prev_price").drop("_key", "_hour")
        write_batch(_jumps(moves, threshold), f"{root}/moves", batch_id)
        whole = F.struct(*ORDER, "snapshot_date", "price_usd")
        write_batch(stored.groupBy("coin_id", "day").agg(F.min(whole).alias("opening"), F.max(whole).alias("closing")),
                    f"{root}/day_ends", batch_id)

    return run_to_end(stream, handle, f"{root}/checkpoint")


def price_jumps(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """The alerts for all rows that have arrived so far, with the ``threshold`` that the stream was started with."""
    by_day = Window.partitionBy("coin_id").orderBy("day")  # a row per coin and day
    ends = read_sink(spark, f"{root}/day_ends", DAY_ENDS)
    latest = F.broadcast(ends.groupBy("day").agg(F.max("batch_id").alias("batch_id")))  # a row per day
    overnight = (ends.join(latest, ["day", "batch_id"])
                 .withColumn("prev_price", F.lag("closing.price_usd").over(by_day)).where("prev_price is not null")
                 .select("coin_id", "opening.*", "prev_price"))
    moves = read_sink(spark, f"{root}/moves", MOVES).join(latest, ["day", "batch_id"]).drop("day", "batch_id")
    return moves.unionByName(_jumps(overnight, threshold)).withColumn(
        "change", F.col("price_usd") / F.col("prev_price") - 1).select("coin_id", "source_file", "line_no", "landed_at", "snapshot_date",
                                            "prev_price", "price_usd", "change")


def price_jump_alerts(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    """Streaming alerts of price moves above 10 percent between arrived observations."""
    root = fresh_dir(spark, "price-jumps")
    start_price_jumps(stream_table(spark, folder, MARKET_QUOTES), root, threshold)
    return price_jumps(spark, root, threshold)


# -- new coin alerts -----------------------------------------------------------
NEW_COIN_COLUMNS = ("coin_id string, first_landed_at timestamp, first_snapshot_date date, first_name string, "
                    "batch_id long")


def start_new_coins(stream: DataFrame, known: DataFrame, root: str):
    """Alert once per coin absent from ``known`` at its first arrival."""
    spark = stream.sparkSession
    alert_path = f"{root}/alerts"
    known_ids = known.select("coin_id").where(F.col("coin_id").isNotNull()).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("coin_id").isNotNull()).join(known_ids, "coin_id", "left_anti")
        first = rows.groupBy("coin_id").agg(
            F.min(F.struct("landed_at", "snapshot_date")).alias("f"),
            F.min(F.struct(F.col("landed_at"), F.col("name").isNull().alias("_nn"), F.col("name"))).alias("n"),
        ).select("coin_id", F.col("f.landed_at").alias("first_landed_at"),
                 F.col("f.snapshot_date").alias("first_snapshot_date"), F.col("n.name").alias("first_name"))
        seen = read_sink(spark, alert_path, NEW_COIN_COLUMNS).where(F.col("batch_id") < batch_id).select("coin_id")
        first = first.join(seen, "coin_id", "left_anti")
        write_batch(first, alert_path, batch_id)

    return run_to_end(stream, handle, f"{root}/checkpoint")


def new_coin_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Coins arriving in the raw zone that the asset dimension does not know."""
    root = fresh_dir(spark, "new-coins")
    start_new_coins(stream_table(spark, folder, MARKET_QUOTES), read_table(spark, folder, ASSET_DIM), root)
    return read_sink(spark, f"{root}/alerts", NEW_COIN_COLUMNS).drop("batch_id")


# -- response health -----------------------------------------------------------
HEALTH = ("hour timestamp, currency string, responses long, errors long, unusable long, empty long, objects long")


def health_counts(checked: DataFrame) -> DataFrame:
    """Per fetch hour and currency: responses, errors, unusable, empty, objects."""
    c = checked.withColumn("hour", utc_hour("fetched_at"))
    return c.groupBy("hour", "currency").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status") != 200, 1)).alias("errors"),
        F.count(F.when((F.col("status") == 200) & ~F.col("usable"), 1)).alias("unusable"),
        F.count(F.when(F.col("usable") & (F.col("objects") == 0), 1)).alias("empty"),
        F.coalesce(F.sum(F.when(F.col("usable"), F.col("objects"))), F.lit(0)).cast("long").alias("objects"))


def start_response_health(stream: DataFrame, root: str):
    """Classify each arriving response once and keep the counts of its fetch day current."""
    spark = stream.sparkSession
    store, counts = f"{root}/responses", f"{root}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = payloads.check_market_responses(batch).withColumn("fetch_date", utc_date("fetched_at"))
        checked = checked.drop("items")
        write_batch(checked, store, batch_id, ("fetch_date",))
        days = touched(checked, "fetch_date")
        if not days:
            return
        stored = spark.read.parquet(store).where(F.col("fetch_date").isin(days))
        once = stored.dropDuplicates(["response_id"])
        replace_dates(health_counts(once).withColumn("fetch_date", utc_date("hour")), counts, "fetch_date")

    return run_to_end(stream, handle, f"{root}/checkpoint")


def response_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming health counts of the market endpoint per fetch hour and currency."""
    root = fresh_dir(spark, "response-health")
    start_response_health(stream_table(spark, folder, MARKET_RESPONSES), root)
    return read_sink(spark, f"{root}/counts", HEALTH).select(
        "hour", "currency", "responses", "errors", "unusable", "empty", "objects")
