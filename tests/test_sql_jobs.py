"""Loads and queries in SQL: named tables, defaults of inserts and CSV files read in place."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotestar.functions.selection import arg_max
from quotestar.plans import catalog, sql_jobs
from quotestar.plans.loads import fact_load
from quotestar.sources import csvfiles
from quotestar.warehouse import Warehouse


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_star_loaded_by_inserts_equals_the_fact_load(spark, request, which):
    folder = request.getfixturevalue(which)
    found = sql_jobs.sql_star_load(spark, folder)
    assert found.where("stamped_rows <> inserted_rows or new_asset_rows > inserted_rows").isEmpty()
    old = spark.read.parquet(f"{folder}/snapshot_fact.parquet").groupBy("snapshot_date").count()
    new = fact_load(spark, folder).groupBy("snapshot_date").count()

    def counts(df, column):
        return {r[0]: r[1] for r in df.where(F.col(column) > 0).select("snapshot_date", column).collect()}
    assert counts(found, "existing_rows") == counts(old, "count")
    assert counts(found, "inserted_rows") == counts(new, "count")


def test_inserts_take_defaults_and_names_keep_their_table(spark, tmp_path):
    wh, other = (Warehouse(spark, str(tmp_path / name)) for name in ("one", "other"))
    catalog.publish(wh, "shop")
    spark.sql("INSERT INTO shop.date_dim (date_key, date) VALUES (1, DATE'2024-01-01')")
    catalog.publish(wh, "shop")
    assert spark.sql("SELECT count(*) FROM shop.date_dim WHERE insert_ts IS NOT NULL AND year IS NULL").first()[0] == 1
    with pytest.raises(ValueError, match="another warehouse"):
        catalog.publish(other, "shop")
    catalog.publish(other, "shop", replace=True)
    assert spark.table("shop.date_dim").count() == 0 and wh.read("date_dim").count() == 1


def as_rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_raw_files_show_their_valid_records(spark, request, which):
    files = spark.read.parquet(f"{request.getfixturevalue(which)}/snapshot_files.parquet")
    latest = arg_max(files, ["path"], ["landed_at", "file_id"], ["path", "dt", "content"])
    valid = csvfiles.with_validation(latest).where("problem is null")
    found = sql_jobs.raw_csv_sql_table(spark, request.getfixturevalue(which))
    assert as_rows(found) == as_rows(csvfiles.typed_rows(valid, ("path", "dt"))) != []


def test_files_landed_later_count_and_dates_are_pruned(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/snapshot_files.parquet").where("file_id % 2 = 0")
    first, last = files.agg(F.min("dt"), F.max("dt")).first()
    root = str(tmp_path / "raw")
    sql_jobs.land_files(files.where(F.col("dt") < last), root)
    spark.sql("CREATE DATABASE IF NOT EXISTS later")
    sql_jobs.publish_raw_files(spark, root, "later.records")
    before = spark.table("later.records").count()
    sql_jobs.land_files(files.where(F.col("dt") == last), root)
    session = spark.newSession()
    assert session.table("later.records").where(F.col("dt") < last).count() == before
    one = session.sql(f"SELECT * FROM later.records WHERE dt = DATE'{first}'")
    assert "PartitionFilters: [isnotnull(dt" in one._jdf.queryExecution().executedPlan().toString()
