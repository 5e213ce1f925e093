"""Forecasts, clusters and streams on small made-up series with known answers."""

from __future__ import annotations

import datetime as dt
import math

from quotestar.plans.loads import history_backfill
from quotestar.plans.models import return_profiles, trend_forecast
from quotestar.streaming import monitors
from quotestar.streaming.common import stream_table

DAY = dt.date(2024, 1, 1)
QUOTES = ("source_file string, line_no int, coin_id string, symbol string, name string, price_usd double, "
          "price_change_percentage_24h double, market_cap_usd double, market_cap_rank long, volume_24h_usd double, "
          "snapshot_date date, landed_at timestamp")


def quote(coin, price, landed, file="raw/crypto_snapshot_a.csv", line=1, day=DAY):
    return (file, line, coin, coin, coin, price, 0.0, 100.0 * price, 1, 1.0, day, landed)


def land(spark, folder, name, rows, schema=QUOTES):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_forecast_continues_an_exact_exponential(spark):
    rows = [("a", DAY + dt.timedelta(i), 100 * math.exp(0.02 * i)) for i in range(200)] + [("b", DAY, 5.0)]
    hist = spark.createDataFrame(rows, "coin_id string, snapshot_date date, market_cap_usd double")
    got = {r["coin_id"]: r for r in trend_forecast(hist, DAY + dt.timedelta(199), 15, 7).collect()}
    assert math.isclose(got["a"]["forecast"], 100 * math.exp(0.02 * 206), rel_tol=1e-6) and got["a"]["days_used"] == 200
    assert math.isclose(got["b"]["forecast"], 5.0, rel_tol=1e-9)


def test_every_coin_has_a_profile(spark):
    rows = [("a", DAY + dt.timedelta(i), 1.0 + i, 10.0) for i in range(20)] + [("b", DAY, 5.0, None)]
    daily = spark.createDataFrame(rows, "coin_id string, snapshot_date date, price_usd double, market_cap_usd double")
    got = {r["coin_id"]: (r["returns"], r["enough"]) for r in return_profiles(daily).collect()}
    assert got == {"a": (19, True), "b": (0, False)}


def test_hours_are_emitted_once_closed_and_again_when_a_late_row_changes_them(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "hours")
    nine, three, four = (dt.datetime(2024, 1, *at) for at in ((1, 9), (2, 15), (2, 16)))
    arriving = [  # prices and landing times of each file, and the closed hours after it: rows, lowest and mean price
        ([(1.0, three)], []),
        ([(3.0, nine)], [(1, 3.0, 3.0)]),
        ([(5.0, nine), (7.0, four)], [(1, 1.0, 1.0), (2, 3.0, 4.0)]),
    ]
    for i, (prices, closed) in enumerate(arriving):
        land(spark, folder, f"market_quotes_{i}", [quote("a", *p) for p in prices])
        monitors.start_hourly_windows(stream_table(spark, folder, "market_quotes"), root)
        got = monitors.closed_windows(spark, root).select("rows", "min_price", "avg_price").collect()
        assert sorted(map(tuple, got)) == closed
    assert sorted(r["priced"] for r in monitors.all_windows(spark, root).collect()) == [1, 1, 2]


def test_streams_without_alerts_return_no_rows(spark, tmp_path):
    folder = str(tmp_path)
    land(spark, folder, "market_quotes", [quote("a", 1.0, dt.datetime(2024, 1, 1, 9))])
    land(spark, folder, "asset_dim", [("a",)], "coin_id string")
    assert monitors.new_coin_alerts(spark, folder).count() == 0
    assert monitors.price_jump_alerts(spark, folder).count() == 0


def test_backfill_of_a_range_ignores_superseded_copies(spark, tmp_path):
    """The later copy of the file holds another date, so the first date has no current row."""
    from quotestar.schemas import ASSET_SCHEMA, DATE_SCHEMA, FACT_SCHEMA
    folder, later = str(tmp_path), DAY + dt.timedelta(1)
    land(spark, folder, "market_quotes", [quote("a", 1.0, dt.datetime(2024, 1, 1, 9)),
                                          quote("a", 2.0, dt.datetime(2024, 1, 2, 9), day=later)])
    for name, schema in (("asset_dim", ASSET_SCHEMA), ("date_dim", DATE_SCHEMA), ("snapshot_fact", FACT_SCHEMA)):
        land(spark, folder, name, [], schema)
    assert history_backfill(spark, folder, end=str(DAY)).count() == 0
    assert history_backfill(spark, folder, start=str(later)).count() == 1
