"""Golden loads into an empty warehouse, calendar cases and key numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotestar.functions.calendar import calendar_columns
from quotestar.operators.keys import number_rows
from quotestar.schemas import STAGE_SCHEMA
from quotestar.sources import csvfiles
from quotestar.warehouse import Warehouse

# Three made-up snapshot days: a rename, a returning asset, quoting, nulls and a
# second coin sharing a symbol.
GOLDEN = [
    ("alpha", "alp", "Alpha", 100.0, 1.5, 1000000.0, 5000.0, 1, dt.date(2024, 1, 5)),
    ("beta", "bet", 'Beta, "The" Coin', 10.0, -2.0, 500000.0, 2500.0, 2, dt.date(2024, 1, 5)),
    ("alpha", "alp", "Alpha Renamed", 110.0, 10.0, 1100000.0, 6000.0, 1, dt.date(2024, 1, 6)),
    ("gamma", "gam", "Gamma", 1e-08, None, 400000.0, None, 2, dt.date(2024, 1, 6)),
    ("alpha", "alp", "Alpha Renamed", 99.0, -10.0, 990000.0, 7000.0, 1, dt.date(2024, 1, 7)),
    ("beta", "bet", 'Beta, "The" Coin', 12.0, 4.0, 600000.0, 3000.0, 2, dt.date(2024, 1, 7)),
    ("aardvark", "gam", "Aardvark", 2.0, 0.0, None, 100.0, None, dt.date(2024, 1, 7)),
]
DAYS = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7)]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, STAGE_SCHEMA)


def counts(wh):
    return tuple(wh.read(t).count() for t in ("stage", "asset_dim", "date_dim", "fact"))


def daily(wh, golden, mode="replace"):
    for d in DAYS:
        wh.load(golden.where(F.col("snapshot_date") == d), mode=mode, land=True)


def test_three_daily_loads(spark, golden, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    daily(wh, golden)
    assert counts(wh) == (7, 4, 3, 7)
    assets = [(r.asset_key, r.coin_id, r.symbol, r.name, r.category, r.launch_date)
              for r in wh.assets().orderBy("asset_key").collect()]
    assert assets == [(1, "alpha", "alp", "Alpha", "", None), (2, "beta", "bet", 'Beta, "The" Coin', "", None),
                      (3, "gamma", "gam", "Gamma", "", None), (4, "aardvark", "gam", "Aardvark", "", None)]
    assert [r.date_key for r in wh.dates().orderBy("date").collect()] == [1, 2, 3]
    pairs = sorted((r.date_key, r.asset_key) for r in wh.facts().collect())
    assert pairs == [(1, 1), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2), (3, 4)]
    assert wh.read("asset_dim").where(F.col("insert_ts").isNull()).count() == 0
    # Reloading a day in replace mode changes nothing; append mode duplicates.
    wh.load(golden.where(F.col("snapshot_date") == DAYS[2]), mode="replace")
    assert counts(wh) == (7, 4, 3, 7)
    wh.load(golden.where(F.col("snapshot_date") == DAYS[2]), mode="append")
    assert counts(wh) == (10, 4, 3, 10)


def test_backfill_variants(spark, golden, tmp_path):
    first = Warehouse(spark, str(tmp_path / "first"))
    first.load(golden, variants="first")
    assert counts(first) == (7, 4, 3, 7)
    keep = Warehouse(spark, str(tmp_path / "keep"))
    keep.load(golden, variants="keep")
    assert counts(keep) == (7, 5, 3, 10)


def test_replay_equals_backfill_and_resumes(spark, golden, tmp_path):
    one = Warehouse(spark, str(tmp_path / "one"))
    one.load(golden)
    runs = Warehouse(spark, str(tmp_path / "runs"))
    runs.replay(golden.where(F.col("snapshot_date") <= DAYS[1]))
    assert runs.replay(golden) == [DAYS[2]]
    assert sorted(map(tuple, runs.assets().collect())) == sorted(map(tuple, one.assets().collect()))
    assert sorted(map(tuple, runs.facts().collect())) == sorted(map(tuple, one.facts().collect()))


def test_null_coin_id_is_rejected(spark, golden, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    bad = golden.limit(1).withColumn("coin_id", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="null coin_id"):
        wh.load(bad)
    assert counts(wh) == (0, 0, 0, 0)


def test_landed_csv_reads_back_exactly(spark, golden, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.land(golden)
    assert sorted(map(tuple, wh.read_raw().collect()), key=str) == sorted(GOLDEN, key=str)
    assert sorted(map(tuple, csvfiles.read_snapshot_csv(spark, wh.raw_root).collect()), key=str) == \
        sorted(GOLDEN, key=str)


CALENDAR = [
    ("2021-01-01", 2021, 1, 1, 1, 6, 0, False),
    ("2023-01-01", 2023, 1, 1, 1, 1, 1, True),
    ("2023-12-31", 2023, 4, 12, 31, 1, 53, True),
    ("2024-01-05", 2024, 1, 1, 5, 6, 0, False),
    ("2024-01-06", 2024, 1, 1, 6, 7, 0, True),
    ("2024-01-07", 2024, 1, 1, 7, 1, 1, True),
    ("2024-01-08", 2024, 1, 1, 8, 2, 1, False),
    ("2024-02-29", 2024, 1, 2, 29, 5, 8, False),
    ("2024-12-31", 2024, 4, 12, 31, 3, 52, False),
]


def test_calendar_cases(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(c[0]),) for c in CALENDAR], "date date")
    got = {str(r["date"]): tuple(r)[1:] for r in df.withColumns(calendar_columns("date")).collect()}
    for c in CALENDAR:
        assert got[c[0]] == c[1:], c[0]


def test_calendar_week_matches_strftime(spark):
    df = spark.range(0, 18628).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", calendar_columns("d")["week"].alias("w")).collect()
    assert all(r.w == int(r.d.strftime("%U")) for r in rows)


def test_number_rows_equals_row_number(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet").select("o_orderkey", "o_orderdate").repartition(7)
    order = [F.col("o_orderdate"), F.col("o_orderkey")]
    ours = number_rows(orders, order)
    ref = orders.withColumn("_ref", F.row_number().over(Window.orderBy(*order)))
    joined = ours.join(ref, ["o_orderkey", "o_orderdate"])
    assert joined.count() == orders.count()
    assert joined.where(F.col("_rn") != F.col("_ref")).count() == 0


def test_group_median_matches_sorting(spark):
    from quotestar.operators.order_stats import group_median
    # Made-up groups: one hot group with many repeated values, odd and even sizes, nulls.
    rows = [("hot", float(i % 7)) for i in range(5001)] + [("even", 1.0), ("even", 4.0), ("even", 2.0),
                                                            ("even", 10.0), ("one", 3.5), ("one", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r.k: r.median for r in group_median(df.withColumn("id", F.monotonically_increasing_id()), ["k"], "v").collect()}
    import statistics
    for k in ("hot", "even", "one"):
        vals = [v for kk, v in rows if kk == k and v is not None]
        assert got[k] == statistics.median(vals)
