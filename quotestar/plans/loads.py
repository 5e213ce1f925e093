"""Load jobs: dimension upserts, fact loads, daily and historical loads, repairs.

Each job builds a fresh warehouse in the shared folder, seeds it with the
existing dimension (and, where needed, fact) tables, performs its writes and
returns what it wrote, read back from the warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.selection import arg_max, current_rows, daily_rows, latest_copies
from quotestar.operators.dimensions import new_assets
from quotestar.operators.facts import resolve_keys, unresolved
from quotestar.operators.topn import top_n_by_market_cap
from quotestar.schemas import ASSET_COLUMNS, DATE_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, STAGE_COLUMNS
from quotestar.session import fresh_dir, freeze
from quotestar.sources import payloads, tables
from quotestar.warehouse import Warehouse

# Last date held by the existing warehouse; raw-zone dates up to it are back-fills.
HISTORY_END = "2022-12-31"


def existing_warehouse(spark: SparkSession, folder: str, label: str, fact: bool = False) -> Warehouse:
    """A new warehouse seeded with the existing dimensions (and fact)."""
    wh = Warehouse(spark, fresh_dir(spark, label))
    wh.seed(assets=tables.asset_dim(spark, folder), dates=tables.date_dim(spark, folder),
            fact=tables.snapshot_fact(spark, folder) if fact else None)
    return wh


def stage_of_quotes(q: DataFrame) -> DataFrame:
    """Raw-zone rows in the nine stage columns."""
    return q.select(*STAGE_COLUMNS)


def asset_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Add every staged coin absent from the asset dimension, with consecutive new keys."""
    wh = existing_warehouse(spark, folder, "asset-upsert")
    new = wh.upsert_assets(stage_of_quotes(tables.quotes(spark, folder)))
    return new.select(*ASSET_COLUMNS)


def date_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Add every staged date absent from the date dimension, with calendar attributes."""
    wh = existing_warehouse(spark, folder, "date-upsert")
    new = wh.upsert_dates(stage_of_quotes(tables.quotes(spark, folder)))
    return new.select(*DATE_COLUMNS)


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """All staged rows into the fact, keys resolved by inner joins, every staged date.

    Repeats, superseded copies and several rows per coin and day stay, as a
    plain insert of the stage would keep them.
    """
    wh = existing_warehouse(spark, folder, "fact-load")
    stage = stage_of_quotes(tables.quotes(spark, folder))
    wh.upsert_assets(stage)
    wh.upsert_dates(stage)
    return wh.load_facts(stage, mode="replace")


def run_date_fact_load(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Stage every raw row, then load the fact rows of one run date (by default the latest)."""
    wh = existing_warehouse(spark, folder, "run-date")
    wh.stage(stage_of_quotes(tables.quotes(spark, folder)))
    return wh.load_date(run_date)


def kept_daily_rows(q: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` daily rows per snapshot date of the current raw zone (coin_id set)."""
    return top_n_by_market_cap(daily_rows(current_rows(q)), n).select(*STAGE_COLUMNS)


def quarantined_rows(q: DataFrame) -> DataFrame:
    """Current raw rows without a coin_id, which loads set aside."""
    return current_rows(q).where(F.col("coin_id").isNull())


def history_backfill(spark: SparkSession, folder: str, n: int = 10, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Every raw-zone date (or those from ``start`` to ``end``) in one pass: top 10
    per day, new keys, fact partitions of the loaded dates replaced.

    Rows without a coin_id are set aside in the warehouse's quarantine report.
    """
    wh = existing_warehouse(spark, folder, "backfill")
    q = tables.quotes(spark, folder)
    if start is not None or end is not None:
        q = latest_copies(q)  # before any date goes: a revised copy may hold other dates
    if start is not None:
        q = q.where(F.col("snapshot_date") >= F.lit(start).cast("date"))
    if end is not None:
        q = q.where(F.col("snapshot_date") <= F.lit(end).cast("date"))
    wh.report("quarantine", quarantined_rows(q))
    kept = kept_daily_rows(q, n)
    return wh.load(kept, mode="replace", variants="first")


def sequential_daily_replay(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Asset keys that daily runs over every raw-zone date, in date order, assign.

    A run keys the coins it adds in coin_id order above the current maximum,
    and a coin is new in the run of the first date it is kept on. So the keys
    of all runs are those of ordering new coins by (first kept date, coin_id)
    once, which this job computes in one pass; ``Warehouse.replay`` performs
    the runs themselves.
    """
    kept = kept_daily_rows(tables.quotes(spark, folder), n)
    new = new_assets(kept, tables.asset_dim(spark, folder), "first")
    first = kept.groupBy("coin_id").agg(F.min("snapshot_date").alias("first_loaded_date"))
    return new.join(first, "coin_id").select("asset_key", "coin_id", "first_loaded_date")


def fact_backfill_replace(spark: SparkSession, folder: str, end: str = HISTORY_END) -> DataFrame:
    """Replace the fact rows of back-filled raw dates (up to ``end``); keep all others.

    New rows use existing keys only; daily rows without both keys are reported
    by ``backfill_unresolved`` and not written. Only the back-fill dates'
    partitions change; a date whose rows all lack keys ends up empty.
    """
    wh = existing_warehouse(spark, folder, "fact-backfill", fact=True)
    q = latest_copies(tables.quotes(spark, folder))
    daily = daily_rows(q).where(F.col("snapshot_date") <= F.lit(end).cast("date")).select(*STAGE_COLUMNS)
    daily = freeze(daily)
    # Back-fill dates: bounded by the calendar up to ``end``.
    dates = [r["snapshot_date"] for r in daily.select("snapshot_date").distinct().collect()]
    wh.report("unresolved", unresolved(daily, wh.read("asset_dim"), wh.read("date_dim")))
    fresh = resolve_keys(daily, wh.read("asset_dim"), wh.read("date_dim")).withColumn("insert_ts", wh.now)
    wh.replace_dates("fact", fresh.select(*FACT_SCHEMA.fieldNames()), dates)
    return wh.facts()


def backfill_unresolved(spark: SparkSession, folder: str, end: str = HISTORY_END) -> DataFrame:
    """Back-fill daily rows that lack an asset or date key."""
    q = latest_copies(tables.quotes(spark, folder))
    daily = daily_rows(q).where(F.col("snapshot_date") <= F.lit(end).cast("date")).select(*STAGE_COLUMNS)
    return unresolved(daily, tables.asset_dim(spark, folder), tables.date_dim(spark, folder))


FACT_ORDER = ["insert_ts", "price_usd", "market_cap_usd", "volume_24h_usd",
              "price_change_percentage_24h", "market_cap_rank", "snapshot_date"]


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """One row per (date_key, asset_key): latest insert, then greatest values (nulls least)."""
    keep = FACT_SCHEMA.fieldNames()
    return arg_max(fact, ["date_key", "asset_key"], FACT_ORDER, keep)


def fact_dedupe_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the fact so each asset and date has one row; only partitions with repeats."""
    wh = existing_warehouse(spark, folder, "fact-dedupe", fact=True)
    fact = wh.read("fact")
    repeated = (fact.groupBy("date_key", "asset_key").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    touched = fact.join(repeated, ["date_key", "asset_key"], "left_semi").select("snapshot_date").distinct()
    dates = [r["snapshot_date"] for r in touched.collect()]
    if dates:
        part = freeze(dedupe_fact(fact.where(F.col("snapshot_date").isin(dates))))
        wh.replace_dates("fact", part.select(*FACT_SCHEMA.fieldNames()), dates)
    return wh.read("fact")


def asset_metadata_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Fill launch date and category of every asset from its coin's latest metadata."""
    wh = existing_warehouse(spark, folder, "enrich")
    meta = payloads.latest_metadata(tables.metadata(spark, folder)).select(
        "coin_id", F.col("launch_date").alias("_ld"), F.col("category").alias("_cat"))
    assets = wh.read("asset_dim")
    enriched = assets.join(meta, "coin_id", "left").select(
        "asset_key", "coin_id", "symbol", "name", F.coalesce("_cat", F.lit("")).alias("category"),
        F.col("_ld").alias("launch_date"), "insert_ts")
    enriched = freeze(enriched)
    enriched.write.mode("overwrite").parquet(wh.path("asset_dim"))
    return wh.read("asset_dim").select(*ASSET_COLUMNS)


def snapshot_from_responses(checked: DataFrame, currency: str | None = "usd", n: int = 10) -> DataFrame:
    """Per (currency, fetch date): the latest usable response's top ``n`` objects."""
    chosen = payloads.latest_usable_per_day(checked, currency)
    items = payloads.market_items(chosen).withColumnRenamed("vs_currency", "currency")
    return top_n_by_market_cap(items, n, groups=("currency", "snapshot_date"))


def unusable(checked: DataFrame) -> DataFrame:
    """Responses that cannot be loaded, with status and reason."""
    return checked.where(~F.col("usable") | ~F.coalesce(F.col("ids_present"), F.lit(False))).select(
        "response_id", "fetched_at", "currency", "status",
        F.coalesce("reason", F.lit("missing_id")).alias("reason"))


def market_snapshot_extract(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every fetch date, the latest usable usd response's top 10, landed as CSV."""
    checked = freeze(payloads.check_market_responses(tables.responses(spark, folder)))
    rows = freeze(snapshot_from_responses(checked, "usd", n).select(*STAGE_COLUMNS))
    wh = Warehouse(spark, fresh_dir(spark, "extract"))
    wh.report("unusable_responses", unusable(checked))
    wh.land(rows)
    return rows


def multi_currency_snapshots(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The daily top-10 snapshot per quote currency, each staged in its own warehouse."""
    checked = payloads.check_market_responses(tables.responses(spark, folder))
    rows = freeze(snapshot_from_responses(checked, None, n).select("currency", *STAGE_COLUMNS))
    root = fresh_dir(spark, "currencies")
    # The quote currencies are a short fixed list of the API's, one warehouse each.
    currencies = [r["currency"] for r in rows.select("currency").distinct().collect()]
    for cur in sorted(c for c in currencies if c is not None):
        Warehouse(spark, f"{root}/{cur}").stage(rows.where(F.col("currency") == cur))
    return rows


def daily_snapshot_load(spark: SparkSession, folder: str, n: int = 10,
                        run_date: dt.date | str | None = None) -> DataFrame:
    """One run date end to end: latest usable usd response of the day, top 10,
    landed as CSV, staged, both dimensions extended, fact partition replaced.

    Without ``run_date`` the run takes the latest fetch date that has a usable
    usd response. Returns the fact rows written for that date.
    """
    checked = payloads.check_market_responses(tables.responses(spark, folder))
    ok = checked.where(F.col("usable") & F.col("ids_present") & (F.col("currency") == "usd"))
    if run_date is None:
        latest = ok.agg(F.max(payloads.utc_date("fetched_at")).alias("d")).first()["d"]
        if latest is None:
            return spark.createDataFrame([], FACT_SCHEMA).select(*FACT_COLUMNS)
        run_date = latest
    day = F.lit(run_date).cast("date")
    snap = snapshot_from_responses(checked.where(payloads.utc_date("fetched_at") == day), "usd", n)
    wh = existing_warehouse(spark, folder, "daily")
    return daily_load(wh, snap.select(*STAGE_COLUMNS))


def daily_load(wh: Warehouse, snapshot: DataFrame, mode: str = "replace") -> DataFrame:
    """Land, stage and load one day's snapshot; return that day's fact rows.

    Coins new to the asset dimension are keyed in coin_id order (all share the
    day as first-seen date), the day itself gets the next date key.
    """
    return wh.load(snapshot, mode=mode, variants="first", land=True)
