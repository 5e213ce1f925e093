"""Row selection over the raw zone: current copies, repeats and one row per key.

The raw zone lands every snapshot file as rows of ``market_quotes``. A file may
be landed again later under the same path with revised values; only its copy
with the greatest ``landed_at`` is current. Reading the same file twice leaves
exact repeats. Both are removed with aggregations that combine map-side, so a
hot file or coin does not end up whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_PREFIX = "raw/crypto_snapshot_"


def latest_copies(quotes: DataFrame) -> DataFrame:
    """Rows of each file's most recently landed copy (repeats still present)."""
    latest = quotes.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    return quotes.join(latest, ["source_file", "landed_at"], "left_semi")


def drop_repeats(quotes: DataFrame) -> DataFrame:
    """Each landed line once.

    Copies of a line are identical rows, so a whole-row distinct is exact; it
    groups on the columns alone (no aggregate buffers), which Spark runs as a
    hash aggregate with a map-side combine.
    """
    return quotes.distinct()


def current_rows(quotes: DataFrame) -> DataFrame:
    """The current raw zone: latest copy of every file, each line once."""
    return drop_repeats(latest_copies(quotes))


def arg_max(df: DataFrame, keys: Sequence[str], order: Sequence, keep: Sequence[str],
            alias: str = "_best") -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``max(struct(order..., keep...))`` is an ordinary aggregate, so it is
    combined map-side before the shuffle and a key holding a third of all rows
    costs no more than any other. Null order values sort lowest.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    payload = [F.col(c) for c in keep if c not in keys]
    best = F.max(F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *payload)).alias(alias)
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"{alias}.{c}").alias(c) for c in keep if c not in keys])


def daily_rows(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (coin_id, snapshot_date): greatest landed_at, source_file, line_no.

    Rows without a coin_id are left out.
    """
    keep = ["coin_id", "snapshot_date", "symbol", "name", "price_usd",
            "price_change_percentage_24h", "market_cap_usd", "volume_24h_usd",
            "market_cap_rank", "landed_at", "source_file", "line_no", *extra]
    rows = current.where(F.col("coin_id").isNotNull())
    return arg_max(rows, ["coin_id", "snapshot_date"],
                   ["landed_at", "source_file", "line_no"], keep)


def is_page_file(col: str = "source_file") -> Column:
    return F.col(col).startswith(PAGE_PREFIX)
