"""Landed CSV files: validation, type inference, strict loads and round trips,
checked against a plain-Python reading with the standard csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from quotestar.functions.selection import current_rows
from quotestar.plans import file_jobs
from quotestar.sources import csvfiles
from quotestar.sources.tables import quotes

HEADER = ["coin_id", "symbol", "name", "price_usd", "price_change_percentage_24h", "market_cap_usd",
          "volume_24h_usd", "market_cap_rank", "snapshot_date"]
INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def is_int(s):
    return bool(INT.match(s)) and -2**63 <= int(s) < 2**63


def is_date(s):
    if not DAY.match(s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def parse(text):
    if text.startswith("﻿"):
        text = text[1:]
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def brute_validation(content):
    recs = parse(content)
    header, data = (recs[0] if recs else None), recs[1:]
    if header != HEADER:
        return len(data), "header"
    for r in data:
        if len(r) != 9:
            return len(data), "value"
        if any(r[i] and not NUM.match(r[i]) for i in (3, 4, 5, 6)):
            return len(data), "value"
        if r[7] and not is_int(r[7]):
            return len(data), "value"
        if r[8] and not is_date(r[8]):
            return len(data), "value"
    if any(r[0] == "" for r in data):
        return len(data), "coin_id"
    return len(data), None


def files(folder):
    return duckdb.execute(f"SELECT file_id, path, dt, landed_at, content FROM '{folder}/snapshot_files.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    exp = {fid: brute_validation(content) for fid, _, _, _, content in files(folder)}
    got = {r["file_id"]: (r["data_rows"], r["problem"])
           for r in file_jobs.snapshot_file_validation(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_schema_inference_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    exp = {}
    for fid, _, _, _, content in files(folder):
        recs = parse(content)
        for i, name in enumerate(recs[0] if recs else []):
            vals = [r[i] for r in recs[1:] if i < len(r) and r[i] != ""]
            if not vals:
                kind = "string"
            elif all(is_int(v) for v in vals):
                kind = "bigint"
            elif all(NUM.match(v) for v in vals):
                kind = "double"
            elif all(is_date(v) for v in vals):
                kind = "date"
            else:
                kind = "string"
            exp[(fid, i + 1)] = (name, kind)
    got = {(r["file_id"], r["position"]): (r["column_name"], r["inferred_type"])
           for r in file_jobs.csv_schema_infer(spark, folder).collect()}
    assert got == exp


def test_stage_load_appends_every_parsable_copy(spark, odd):
    exp = []
    for fid, _, _, _, content in files(odd):
        n, problem = brute_validation(content)
        if problem in (None, "coin_id"):
            for r in parse(content)[1:]:
                exp.append((fid, r[0] or None, r[2] or None))
    got = [(r["file_id"], r["coin_id"], r["name"]) for r in file_jobs.raw_files_stage_load(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(exp, key=str)


def test_daily_counts_match_python(spark, odd):
    by_dt = {}
    latest = {}
    for fid, path, d, landed, content in files(odd):
        by_dt.setdefault(d, {"paths": set(), "copies": 0})
        by_dt[d]["paths"].add(path)
        by_dt[d]["copies"] += 1
        if path not in latest or (landed, fid) > latest[path][:2]:
            latest[path] = (landed, fid, d, content)
    exp = {}
    for d, v in by_dt.items():
        exp[d] = [len(v["paths"]), v["copies"], 0, 0, set()]
    for landed, fid, d, content in latest.values():
        n, problem = brute_validation(content)
        if problem is None:
            exp[d][2] += 1
            exp[d][3] += n
            exp[d][4] |= {r[0] for r in parse(content)[1:] if r[0]}
    exp = {d: (a, b, c, n, len(s)) for d, (a, b, c, n, s) in exp.items()}
    got = {r["dt"]: (r["paths"], r["copies"], r["valid_paths"], r["data_rows"], r["coins"])
           for r in file_jobs.raw_zone_daily_counts(spark, odd).collect()}
    assert got == exp


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Values made up for the test: commas, quotes, backslashes, tabs, line breaks,
    # padding, accents, CJK, emoji, an empty name and tiny prices.
    names = ['Beta, "The" Coin', "back\\slash", "tab\there", "two\r\nlines", "  padded  ", "Åccént",
             "日本語", "🚀 moon", "", None, 'a "q"\nb']
    rows = [(f"c{i}", f"S{i}", n, 1e-9 * (i + 1), None if i % 3 else -2.5, 1e12 + i, None, i + 1,
             dt.date(2024, 1, 5 + i % 3)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, csvfiles.STAGE_SCHEMA)
    root = str(tmp_path / "raw")
    csvfiles.write_snapshot_csv(df, root)
    back = {r["coin_id"]: tuple(r) for r in csvfiles.read_snapshot_csv(spark, root).collect()}
    for r in rows:
        want = list(r)
        if want[2] == "":
            want[2] = None
        assert back[r[0]] == tuple(want)
    # Rewriting a date replaces its file; other dates stay.
    csvfiles.write_snapshot_csv(df.where("snapshot_date = '2024-01-05'").limit(1), root)
    again = csvfiles.read_snapshot_csv(spark, root)
    assert again.where("snapshot_date = '2024-01-05'").count() == 1
    assert again.where("snapshot_date <> '2024-01-05'").count() == sum(1 for r in rows if r[8] != dt.date(2024, 1, 5))


def test_stage_csv_export_round_trip(spark, odd):
    cur = current_rows(quotes(spark, odd)).select(*HEADER)
    exp = sorted((tuple(None if (c in (1, 2) and v == "") else v for c, v in enumerate(r)) for r in cur.collect()),
                 key=str)
    got = sorted((tuple(r) for r in file_jobs.stage_csv_export(spark, odd).collect()), key=str)
    assert got == exp


@pytest.mark.parametrize("record, problem", [
    ('a,s,"' + "n" * 200_000 + '",1,1,1,1,1,2024-01-01', None),
    ('a,s,"open,1,1,1,1,1,2024-01-01', "value"),
    ('a,s,n,"1\n",1,1,1,1,2024-01-01', "value"),
])
def test_long_fields_load_and_broken_values_are_told(spark, record, problem):
    """The records are made up."""
    from quotestar.schemas import STAGE_COLUMNS
    from quotestar.sources.csvfiles import with_validation
    files = spark.createDataFrame([(1, ",".join(STAGE_COLUMNS) + "\n" + record)], "file_id long, content string")
    row = with_validation(files).first()
    assert (row["problem"], row["data_rows"]) == (problem, 1)


def test_swapped_header_is_refused(spark, tmp_path):
    from quotestar.schemas import STAGE_COLUMNS
    from quotestar.sources.csvfiles import read_snapshot_csv
    names = [STAGE_COLUMNS[0], STAGE_COLUMNS[2], STAGE_COLUMNS[1], *STAGE_COLUMNS[3:]]
    (tmp_path / "dt=2024-01-01").mkdir()
    (tmp_path / "dt=2024-01-01" / "part.csv").write_text(",".join(names) + "\na,n,s,1,1,1,1,1,2024-01-01\n")
    with pytest.raises(Exception, match="header"):
        read_snapshot_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("text, records", [
    ('a,b\r\n1,"x"y\r\n2,z\r\n3,"open\r\n4,w', [["a", "b"], ["1", '"x"y'], ["2", "z"], ["3", '"open'], ["4", "w"]]),
    ('﻿a,"b ""c"", d"\n\n"line\r\nbreak",\n,\n""', [["a", 'b "c", d'], ["line\r\nbreak", None], [None, None], [None]]),
    ('5" tall, "no"\r" ",x', [['5" tall', ' "no"'], [" ", "x"]]), ("", []), (None, None)])
def test_quotes_cost_no_record(spark, text, records):
    """Made-up texts, some with quotes where none belong."""
    found = spark.createDataFrame([(text,)], "content string").select(csvfiles.csv_records(F.col("content")))
    assert found.first()[0] == records
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
