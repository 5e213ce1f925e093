"""New rows for the asset and date dimensions.

Both dimensions are insert-only: a natural key already present is never
changed (later renames are ignored), and new keys continue from the highest
existing key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions.calendar import calendar_columns
from quotestar.operators.keys import assign_keys, assign_keys_small, max_key
from quotestar.schemas import ASSET_COLUMNS, DATE_COLUMNS


def first_spellings(stage: DataFrame) -> DataFrame:
    """Per coin_id: first-seen date and the symbol and name of its least
    (snapshot_date, symbol, name) row, nulls last, strings by code point."""
    rows = stage.where(F.col("coin_id").isNotNull())
    first = F.min(F.struct(
        F.col("snapshot_date").isNull().alias("d0"), F.col("snapshot_date").alias("d"),
        F.col("symbol").isNull().alias("s0"), F.col("symbol").alias("s"),
        F.col("name").isNull().alias("n0"), F.col("name").alias("n"))).alias("f")
    return rows.groupBy("coin_id").agg(first).select(
        "coin_id", F.col("f.d").alias("first_seen"), F.col("f.s").alias("symbol"),
        F.col("f.n").alias("name"))


def all_spellings(stage: DataFrame) -> DataFrame:
    """Every distinct (coin_id, symbol, name), each with its first-seen date.

    This is the behaviour of a loader that takes ``DISTINCT coin_id, symbol,
    name``: a new coin staged under two spellings gets two keys.
    """
    rows = stage.where(F.col("coin_id").isNotNull())
    return rows.groupBy("coin_id", "symbol", "name").agg(F.min("snapshot_date").alias("first_seen"))


def new_assets(stage: DataFrame, dim: DataFrame, variants: str = "first",
               base: int | None = None) -> DataFrame:
    """Assets of ``stage`` whose coin_id is not in ``dim``, keyed consecutively.

    Keys follow the coin's first-seen date, then coin_id (then symbol and
    name when ``variants="keep"``). Category is '' and launch date null
    until metadata enrichment fills them.
    """
    if variants == "first":
        cand = first_spellings(stage)
    elif variants == "keep":
        cand = all_spellings(stage)
    else:
        raise ValueError(f"variants must be 'first' or 'keep', not {variants!r}")
    known = dim.select("coin_id").where(F.col("coin_id").isNotNull())
    cand = cand.join(known, "coin_id", "left_anti")
    start = max_key(dim, "asset_key") if base is None else base
    order = [F.col("first_seen").asc(), F.col("coin_id").asc(),
             F.col("symbol").asc_nulls_last(), F.col("name").asc_nulls_last()]
    keyed = assign_keys(cand, start, "asset_key", order)
    return keyed.select(
        "asset_key", "coin_id", "symbol", "name",
        F.lit("").alias("category"), F.lit(None).cast("date").alias("launch_date"))


def new_dates(dates: DataFrame, dim: DataFrame, column: str = "snapshot_date",
              base: int | None = None) -> DataFrame:
    """Distinct dates of ``dates[column]`` absent from ``dim``, keyed in date order,
    with their calendar attributes."""
    cand = (dates.select(F.col(column).alias("date")).where(F.col("date").isNotNull()).distinct()
            .join(dim.select("date"), "date", "left_anti"))
    start = max_key(dim, "date_key") if base is None else base
    keyed = assign_keys_small(cand, start, "date_key", [F.col("date")])
    return keyed.withColumns(calendar_columns("date")).select(*DATE_COLUMNS)


__all__ = ["first_spellings", "all_spellings", "new_assets", "new_dates", "ASSET_COLUMNS"]
