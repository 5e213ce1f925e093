"""Load jobs driven by landed responses, metadata enrichment and approximations,
checked against plain-Python or exact answers."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from quotestar.plans import loads, models
from quotestar.sources.tables import responses


def test_metadata_enrich_matches_python(spark, odd):
    meta = duckdb.execute(f"SELECT coin_id, fetched_at, status, body FROM '{odd}/metadata_responses.parquet'").fetchall()
    latest = {}
    for c, f, s, b in meta:
        key = (f, b is not None, b or "")
        if c not in latest or key > latest[c][0]:
            latest[c] = (key, s, b)
    exp = {}
    for row in duckdb.execute(f"SELECT asset_key, coin_id FROM '{odd}/asset_dim.parquet'").fetchall():
        launch, cat = None, ""
        if row[1] in latest:
            _, s, b = latest[row[1]]
            try:
                obj = json.loads(b) if b is not None else None
            except ValueError:
                obj = None
            if s == 200 and isinstance(obj, dict):
                cats = obj.get("categories")
                if not (isinstance(cats, list) and any(c is None for c in cats)):
                    g = obj.get("genesis_date")
                    try:
                        launch = dt.date.fromisoformat(g) if isinstance(g, str) and len(g) == 10 else None
                    except ValueError:
                        launch = None
                    cat = ", ".join(cats) if isinstance(cats, list) else ""
        exp[row[0]] = (launch, cat)
    got = {r.asset_key: (r.launch_date, r.category) for r in loads.asset_metadata_enrich(spark, odd).collect()}
    assert got == exp


def test_direction_model_reports_held_out_accuracy(spark, sf001):
    rows = {r.split: r for r in models.next_day_direction_model(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].rows > 0 and 0.0 <= rows["test"].accuracy <= 1.0


def test_clusters_cover_profiled_coins(spark, sf001):
    out = models.asset_return_clusters(spark, sf001)
    assert out.count() == out.select("coin_id").distinct().count() > 0
    # Coins with too few returns have a profile but no cluster.
    least = out.where("cluster is not null").agg(F.min("returns")).first()[0]
    assert out.where(F.col("cluster").isNull() != (F.col("returns") < least)).count() == 0
    assert out.where(F.col("cluster").isNull() & F.col("silhouette").isNotNull()).count() == 0
    out = out.where("cluster is not null")
    sil = {r.silhouette for r in out.collect()}
    assert len(sil) == 1 and (None in sil or -1.0 <= sil.pop() <= 1.0)


def test_forecast_one_row_per_top_coin(spark, sf001):
    out = models.cap_forecast_7d(spark, sf001).collect()
    assert 0 < len(out) <= 10
    assert all(r.forecast_market_cap > 0 and r.forecast_date > r.last_date for r in out)
    scored = [r.backtest_error for r in out if r.backtest_error is not None]
    assert scored and all(e >= 0 for e in scored)
