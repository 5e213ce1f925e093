"""Properties of the loads: stable keys, idempotent upserts, resolvable facts,
and results that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotestar.operators.keys import number_rows
from quotestar.plans import loads, raw_zone, star_reports
from quotestar.session import fresh_dir
from quotestar.sources import tables
from quotestar.warehouse import Warehouse


def test_second_upsert_adds_nothing(spark, odd):
    wh = Warehouse(spark, fresh_dir(spark, "twice"))
    wh.seed(assets=tables.asset_dim(spark, odd), dates=tables.date_dim(spark, odd))
    stage = loads.stage_of_quotes(tables.quotes(spark, odd))
    first = wh.upsert_assets(stage).count()
    assert first > 0
    assert wh.upsert_assets(stage).count() == 0
    assert wh.upsert_dates(stage).count() >= 0 and wh.upsert_dates(stage).count() == 0
    keys = [r.asset_key for r in wh.read("asset_dim").orderBy("asset_key").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_backfill_facts_all_resolve(spark, odd):
    wh = Warehouse(spark, fresh_dir(spark, "resolve"))
    wh.seed(assets=tables.asset_dim(spark, odd), dates=tables.date_dim(spark, odd))
    wh.load(loads.kept_daily_rows(tables.quotes(spark, odd)))
    fact = wh.read("fact")
    assert fact.count() > 0
    assert star_reports.integrity_problems(fact, wh.read("asset_dim"), wh.read("date_dim")).count() == 0


def test_partition_count_changes_no_result(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, raw_zone.daily_top_n(spark, odd).collect()), key=str))
            results.append(sorted(map(tuple, loads.history_backfill(spark, odd).collect()), key=str))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 10**6)), min_size=1, max_size=300),
       st.integers(1, 9))
def test_number_rows_is_a_global_row_number(spark, rows, parts):
    df = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=d), k, i) for i, (d, k) in enumerate(rows)],
                               "d date, k long, i long").repartition(parts)
    order = [F.col("d"), F.col("k"), F.col("i")]
    ours = {r.i: r._rn for r in number_rows(df, order).collect()}
    ref = {r.i: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert ours == ref
