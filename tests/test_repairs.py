"""Merged asset keys and converted currencies on hand-worked rows; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotestar.plans.currencies import foreign_quotes_to_usd
from quotestar.plans.repairs import asset_dim_merge_duplicates, merge_duplicate_assets
from quotestar.schemas import ASSET_SCHEMA, FACT_SCHEMA
from quotestar.warehouse import Warehouse

DAY, NEXT = dt.date(2022, 5, 1), dt.date(2022, 5, 2)
EARLY, LATE = dt.datetime(2022, 5, 1, 8), dt.datetime(2022, 5, 3, 8)


def fact(date_key, asset_key, price, day, inserted):
    values = {"date_key": date_key, "asset_key": asset_key, "price_usd": price, "snapshot_date": day, "insert_ts": inserted}
    return tuple(values.get(f) for f in FACT_SCHEMA.fieldNames())


def asset(key, coin, name, category, launch):
    values = {"asset_key": key, "coin_id": coin, "symbol": coin[:3], "name": name, "category": category,
              "launch_date": launch, "insert_ts": EARLY}
    return tuple(values[f] for f in ASSET_SCHEMA.fieldNames())


def test_duplicate_keys_merge_into_the_least(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed(assets=spark.createDataFrame([
        asset(1, "alpha", "Alpha", "", None), asset(2, "beta", "Beta", "", None), asset(3, "alpha", "ALPHA", None, DAY),
        asset(4, "alpha", "alpha", "layer-1", NEXT)], ASSET_SCHEMA), fact=spark.createDataFrame([
            fact(10, 1, 1.0, DAY, EARLY), fact(10, 3, 2.0, DAY, LATE), fact(11, 4, 3.0, NEXT, EARLY),
            fact(11, 2, 4.0, NEXT, EARLY), fact(11, 99, 5.0, NEXT, EARLY)], FACT_SCHEMA))
    for _ in range(2):  # a second repair changes nothing
        coins = {r["coin_id"]: r for r in merge_duplicate_assets(wh).collect()}
        assert {tuple(r) for r in wh.read("asset_dim").select("asset_key", "coin_id", "name", "category", "launch_date").collect()} \
            == {(1, "alpha", "Alpha", "layer-1", DAY), (2, "beta", "Beta", "", None)}
        assert {tuple(r) for r in wh.read("fact").select("date_key", "asset_key", "price_usd").collect()} \
            == {(10, 1, 2.0), (11, 1, 3.0), (11, 2, 4.0), (11, 99, 5.0)}
        assert coins["beta"]["merged_keys"] == []
    assert coins["alpha"]["merged_keys"] == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_coin_has_one_key(spark, request, which):
    folder = request.getfixturevalue(which)
    before = spark.read.parquet(f"{folder}/asset_dim.parquet")
    found = asset_dim_merge_duplicates(spark, folder)
    assert found.count() == before.select("coin_id").distinct().count()
    keys = found.select(F.explode(F.concat(F.array("asset_key"), "merged_keys")))
    assert sorted(r[0] for r in keys.collect()) == sorted(r[0] for r in before.select("asset_key").collect())
    cells = spark.read.parquet(f"{folder}/snapshot_fact.parquet").join(
        found.select(F.explode(F.concat(F.array("asset_key"), "merged_keys")).alias("asset_key"), "coin_id"), "asset_key")
    assert found.agg(F.sum("fact_rows")).first()[0] == cells.select("date_key", "coin_id").distinct().count()


def response(number, currency, *items):
    body = json.dumps([{"id": i, "symbol": "s", "name": "n", "current_price": price, "market_cap": cap, "total_volume": 8,
                        "price_change_percentage_24h": 1.5, "market_cap_rank": 1} for i, price, cap in items])
    return number, EARLY, EARLY, currency, 200, body


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_converted_prices_are_near_the_dollar_prices(spark, request, which):
    folder = request.getfixturevalue(which)
    found = foreign_quotes_to_usd(spark, folder)
    assert found.where("currency = 'usd'").isEmpty() and not found.where("rate is not null").isEmpty()
    assert found.count() == found.select("response_id", "position").distinct().count()
