"""Replaced dates, revised files and loads of single dates, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from quotestar.plans import catalog
from quotestar.schemas import STAGE_COLUMNS, STAGE_SCHEMA
from quotestar.sources import csvfiles
from quotestar.streaming import boards, ingest
from quotestar.streaming.common import stream_table
from quotestar.warehouse import Warehouse

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
QUOTE = ("source_file string, line_no int, coin_id string, symbol string, name string, price_usd double, "
         "price_change_percentage_24h double, market_cap_usd double, volume_24h_usd double, "
         "market_cap_rank bigint, snapshot_date date, landed_at timestamp")


def stage_row(coin, day, cap=1.0):
    return (coin, coin[:1], coin, 1.0, None, cap, 1.0, 1, day)


def land(spark, rows, schema, folder, table, number):
    """Add one more Parquet file of ``table``, younger than those before it."""
    path = f"{folder}/{table}_{number}.parquet"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_700_000_000 + 60 * number,) * 2)


def test_replaced_date_without_rows_becomes_empty(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load(spark.createDataFrame([stage_row("a", D1), stage_row("b", D2)], STAGE_SCHEMA))
    wh.load(spark.createDataFrame([], STAGE_SCHEMA), dates=[D1])
    assert [r["snapshot_date"] for r in wh.read("stage").collect()] == [D2]
    assert [r["snapshot_date"] for r in wh.facts().collect()] == [D2]


def test_one_date_load_leaves_other_dates(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.stage(spark.createDataFrame([stage_row("a", D1), stage_row("b", D2), stage_row("b", D2)], STAGE_SCHEMA))
    for _ in range(2):
        assert [(r["asset_key"], r["snapshot_date"]) for r in wh.load_date().collect()] == [(2, D2), (2, D2)]
    assert wh.facts().count() == 2 and wh.assets().count() == 2
    wh.load_date("2024-05-01")
    assert wh.facts().count() == 3


def test_board_forgets_a_date_that_a_revision_dropped(spark, tmp_path):
    folder, root = str(tmp_path / "land"), str(tmp_path / "board")

    def quote(file, coin, day, hour):
        return (file, 1, *stage_row(coin, day), dt.datetime(2024, 5, 3, hour))
    batches = [[quote("f", "a", D1, 1)], [quote("f", "a", D2, 2)], [quote("g", "b", D1, 3)]]
    expected = [{("a", D1)}, {("a", D2)}, {("a", D2), ("b", D1)}]
    for i, (rows, want) in enumerate(zip(batches, expected)):
        land(spark, rows, QUOTE, folder, "market_quotes", i)
        boards.start_board(stream_table(spark, folder, "market_quotes"), root)
        assert {(r["coin_id"], r["snapshot_date"]) for r in spark.read.parquet(f"{root}/board").collect()} == want


def test_header_only_revision_retires_the_older_copy(spark, tmp_path):
    folder, root = str(tmp_path / "land"), str(tmp_path / "ingest")
    wh = Warehouse(spark, f"{root}/warehouse")
    header = ",".join(STAGE_COLUMNS) + "\r\n"
    for i, text in enumerate([header + "a,a,A,1,2,3,4,1,2024-05-01\r\n", header]):
        land(spark, [(i, "raw/x.csv", D1, dt.datetime(2024, 5, 3, i), text)],
             "file_id bigint, path string, dt date, landed_at timestamp, content string", folder, "snapshot_files", i)
        ingest.start_ingest(stream_table(spark, folder, "snapshot_files"), root, wh)
        assert wh.facts().count() == wh.read("stage").count() == 1 - i


def test_any_header_loads_with_detected_types(spark, tmp_path):
    text = "when,n,n,note\n2024-05-01,1,1.5, x \n2024-05-02,,oops,\"a,b\"\n"
    files = spark.createDataFrame([(1, text), (2, "n\n"), (3, "")], "file_id bigint, content string")
    typed = csvfiles.with_column_types(csvfiles.with_validation(files))
    got = {(r["record"], r["position"]): tuple(r)[4:] for r in csvfiles.detected_values(typed).collect()}
    assert got == {
        (1, 1): ("date", None, None, D1, None), (1, 2): ("bigint", 1, None, None, None),
        (1, 3): ("string", None, None, None, "1.5"), (1, 4): ("string", None, None, None, " x "),
        (2, 1): ("date", None, None, D2, None), (2, 2): ("bigint", None, None, None, None),
        (2, 3): ("string", None, None, None, "oops"), (2, 4): ("string", None, None, None, "a,b")}
    tables = [spark.read.parquet(p) for p in csvfiles.append_detected_tables(typed, str(tmp_path / "tables"))]
    wide = next(t for t in tables if "when" in t.columns)
    assert wide.dtypes == [("when", "date"), ("n", "bigint"), ("column_3", "string"), ("note", "string")]
    assert sorted(map(tuple, wide.collect())) == [(D1, 1, "1.5", " x "), (D2, None, "oops", "a,b")]


def test_published_tables_join_by_name(spark, odd):
    described = catalog.warehouse_sql_tables(spark, odd).collect()
    rows = {r["table_name"]: r["rows"] for r in described}
    source = {"crypto_raw_stage": "market_quotes", "crypto_asset_dim": "asset_dim", "date_dim": "date_dim",
              "crypto_market_snapshot_fact": "snapshot_fact"}
    assert rows == {name: spark.read.parquet(f"{odd}/{t}.parquet").count() for name, t in source.items()}
    assert {r["column_name"] for r in described if r["is_partition"]} == {"snapshot_date"}
    joined = spark.sql("SELECT count(*) AS n FROM crypto_dw.crypto_market_snapshot_fact f "
                       "JOIN crypto_dw.crypto_asset_dim a ON a.asset_key = f.asset_key "
                       "JOIN crypto_dw.date_dim d ON d.date_key = f.date_key").first()
    assert joined["n"] > 0
