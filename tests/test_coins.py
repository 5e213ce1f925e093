"""Coin reports on made-up daily rows whose results are worked out by hand or with numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from quotestar.plans import coins

DAILY = "coin_id string, snapshot_date date, symbol string, name string, price_usd double, market_cap_usd double"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_overview_fills_missing_days(spark):
    rows = [("a", day(0), "a", "A", 8.0, 1.0), ("a", day(3), "a", "A", 10.0, 1.0), ("a", day(5), "x", None, 10.0, 1.0),
            ("a", day(8), None, "New", 5.0, None), ("a", day(9), "a", "A", None, 9.0), ("b", day(1), "b", "B", 0.0, 2.0)]
    found = {r["coin_id"]: r for r in coins.overview(spark.createDataFrame(rows, DAILY)).collect()}
    a, b = found["a"], found["b"]
    assert (a["last_date"], a["symbol"], a["name"], a["price_usd"], a["market_cap_usd"]) == (day(8), None, "New", 5.0, None)
    assert (a["change_1d"], a["change_7d"], a["change_30d"], a["change_365d"]) == (-50.0, -37.5, None, None)
    assert (a["high_price"], a["high_date"], a["from_high"]) == (10.0, day(3), -50.0)
    assert a["week_prices"] == [8.0, 10.0, 10.0, 10.0, 10.0, 10.0, 5.0]
    assert b["week_prices"] == [0.0] and b["from_high"] is None and b["change_1d"] is None


def test_cohorts_keep_months_without_coins(spark):
    rows = [("old", day(0), "o", "O", 1.0, 1.0), ("a", day(2), "a", "A", 2.0, 1.0), ("a", day(20), "a", "A", 3.0, 1.0),
            ("b", day(4), "b", "B", 4.0, 1.0), ("b", day(70), "b", "B", 1.0, 1.0), ("c", day(71), "c", "C", 1.0, 1.0)]
    daily = spark.createDataFrame(rows, DAILY)
    got = sorted(map(tuple, coins.cohorts(daily, daily.where("coin_id = 'old'")).collect()))
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert got == [(january, january, 0, 2, 2, 0.25), (january, february, 1, 2, 0, None),
                   (january, march, 2, 2, 1, -0.75), (march, march, 0, 1, 1, 0.0)]


def test_beta_equals_a_least_squares_line(spark):
    rng = np.random.default_rng(8)
    rows = []
    for coin, steps in (("a", rng.normal(size=20)), ("b", rng.normal(size=20)), ("flat", np.zeros(20)), ("short", np.ones(5))):
        for n, price in enumerate(np.exp(np.cumsum(steps))):
            if (coin, n) != ("b", 7):  # a gap costs two returns
                rows.append((coin, day(n), "s", "n", float(price), float(price * 100)))
    found = {r["coin_id"]: r for r in coins.market_beta(spark.createDataFrame(rows, DAILY)).collect()}
    caps = {(c, d): m for c, d, _, _, _, m in rows}

    def both(d):
        return [c for c in "a b flat short".split() if (c, day(d)) in caps and (c, day(d - 1)) in caps]
    market = {d: np.log(sum(caps[c, day(d)] for c in both(d)) / sum(caps[c, day(d - 1)] for c in both(d))) for d in range(1, 20)}
    assert set(found) == {"a", "b", "flat"} and found["flat"]["r_squared"] is None and found["b"]["days"] == 17
    for coin in "ab":
        days = [d for d in range(1, 20) if coin in both(d)]
        x, y = [market[d] for d in days], [np.log(caps[coin, day(d)] / caps[coin, day(d - 1)]) for d in days]
        beta, alpha = np.polyfit(x, y, 1)
        r = found[coin]
        assert (r["beta"], r["alpha"], r["r_squared"]) == pytest.approx((beta, alpha, np.corrcoef(x, y)[0, 1] ** 2))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reports_over_given_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    assert coins.coin_overview(spark, folder).count() > 0
    assert coins.listing_cohorts(spark, folder).where("age = 0 and active <> listed").isEmpty()
    assert coins.coin_market_beta(spark, folder).where("r_squared > 1.000001 or r_squared < 0").isEmpty()
