"""Dated writes and loads: every row written once, and nothing changed by a load that fails."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from quotestar.schemas import STAGE_SCHEMA
from quotestar.sources.writes import LEAST_TASK_SETTING, replace_dates
from quotestar.warehouse import SCHEMAS, Warehouse

D1, D2, D3 = (dt.date(2024, 5, day) for day in (1, 2, 3))


def stage(spark, *rows):
    """Made-up stage rows of (coin_id, price, date)."""
    return spark.createDataFrame([(c, c, c, p, None, 1.0, None, 1, d) for c, p, d in rows], STAGE_SCHEMA)


def contents(wh):
    return {t: sorted(map(str, wh.read(t).collect())) for t in SCHEMAS}


def test_a_failed_load_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.load(stage(spark, ("a", 1.0, D1), ("b", 2.0, D2)))
    before = contents(wh)
    # Many good rows of other tasks do not appear either.
    good = spark.range(0, 2000, 1, 4).select(F.concat(F.lit("new"), "id").alias("coin_id"))
    good = stage(spark, ("a", 9.0, D1)).drop("coin_id").crossJoin(good)
    for mode in ("replace", "append"):
        with pytest.raises(Exception, match="null coin_id"):
            wh.load(good.unionByName(stage(spark, (None, 1.0, D2))), mode=mode)
        assert contents(wh) == before


def test_replaced_dates_compute_each_row_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = stage(spark, *[(f"c{i}", float(i), d) for i in range(50) for d in (D1, D2)])
    counted = rows.mapInArrow(count, STAGE_SCHEMA)
    wh = Warehouse(spark, str(tmp_path))
    assert wh.load(counted).count() == 100
    assert computed.value == 100
    assert wh.read("stage").count() == wh.facts().count() == 100


def test_replaced_dates_are_returned(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "x int, day date"
    assert replace_dates(spark.createDataFrame([(1, D1), (2, D2), (3, None)], schema), path, "day") == {D1, D2, None}
    least = spark.conf.get(LEAST_TASK_SETTING)
    assert replace_dates(spark.createDataFrame([(4, D2)], schema), path, "day", [D1, D3]) == {D2}
    assert replace_dates(spark.createDataFrame([], schema), path, "day") == set()
    assert {tuple(r) for r in spark.read.schema(schema).parquet(path).collect()} == {(4, D2), (3, None)}
    assert spark.conf.get(LEAST_TASK_SETTING) == least


def test_rows_without_a_date_are_staged_and_returned(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    staged = wh.stage(stage(spark, ("a", 1.0, D1), ("b", 2.0, None)))
    assert {(r["coin_id"], r["snapshot_date"]) for r in staged.collect()} == {("a", D1), ("b", None)}
    assert {r["coin_id"] for r in wh.stage(stage(spark, ("c", 1.0, D1))).collect()} == {"c"}
    assert wh.stage(stage(spark)).count() == 0


def test_a_large_date_is_split_over_tasks(spark, tmp_path):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        rows = spark.range(0, 100_000, 1, 8).select(
            F.rand(1).alias("x"), F.when(F.col("id") % 100 == 0, F.lit(D2)).otherwise(F.lit(D1)).alias("day"))
        replace_dates(rows, str(tmp_path), "day")
    finally:
        spark.conf.set(setting, before)
    assert len(glob.glob(f"{tmp_path}/day={D1}/*.parquet")) > 3
    assert len(glob.glob(f"{tmp_path}/day={D2}/*.parquet")) == 1
