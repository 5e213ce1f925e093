"""Physical plans: partition pruning, column pruning, partial limits, no Python in hot paths."""

from __future__ import annotations

import pytest

from quotestar.plans import raw_zone, star_reports
from quotestar.plans.stage_scan import scan_dates, write_partitioned
from quotestar.sources.tables import quotes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reads_only_its_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "stage")
    write_partitioned(quotes(spark, sf001), path)
    df = scan_dates(spark, path, "2024-01-01", "2024-06-30")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in text
    assert "2024-01-01" in text or "19723" in text
    files = {r[0] for r in df.selectExpr("input_file_name()").distinct().collect()}
    assert files and all("snapshot_date=2024-0" in f for f in files)


def test_top_n_limits_before_the_shuffle(spark, sf001):
    text = plan(raw_zone.daily_top_n(spark, sf001))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [raw_zone.daily_top_n, raw_zone.stage_quality_report,
                                 star_reports.price_trend])
def test_no_python_in_hot_queries(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(raw_zone.asset_first_seen(spark, sf001))
    assert "ReadSchema: struct<coin_id:string,snapshot_date:date>" in text
