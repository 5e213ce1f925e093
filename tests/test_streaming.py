"""Streams fed in several batches, stopped and restarted, end equal to the batch answer."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotestar.plans import raw_zone
from quotestar.plans.file_jobs import raw_zone_daily_counts
from quotestar.schemas import STAGE_SCHEMA
from quotestar.streaming import boards, ingest, monitors
from quotestar.streaming.common import read_sink, stream_table
from quotestar.warehouse import Warehouse


def land_in_parts(spark, folder, table, target, parts, order="landed_at"):
    """Copy a small test table into ``parts`` files in ``order``, as files landing over time."""
    os.makedirs(target, exist_ok=True)
    t = pq.read_table(f"{folder}/{table}.parquet").sort_by(order)
    size = -(-t.num_rows // parts)
    for p in range(parts):
        path = f"{target}/{table}_part{p:03d}.parquet"
        pq.write_table(t.slice(p * size, size), path)
        # Files land one after another: the stream picks them up in that order.
        os.utime(path, (1_700_000_000 + 60 * p, 1_700_000_000 + 60 * p))


def rows(df):
    """Rows as sorted tuples, floats to 9 significant digits (merge order moves the last bits)."""
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_board_over_batches_and_restart(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    land_in_parts(spark, odd, "market_quotes", land, 4)
    root = str(tmp_path / "board")
    boards.start_board(stream_table(spark, land, "market_quotes", max_files=1), root)
    got = spark.read.parquet(f"{root}/board").select(*boards.BOARD_COLUMNS)
    assert rows(got) == rows(raw_zone.daily_top_n(spark, odd))


def test_board_restart_resumes(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    df = spark.read.parquet(f"{odd}/market_quotes.parquet")
    early = df.where(F.col("landed_at") < F.lit("2024-01-01").cast("timestamp"))
    os.makedirs(land)
    t = pq.read_table(f"{odd}/market_quotes.parquet").sort_by("landed_at")
    cut = len([r for r in early.select("landed_at").collect()])
    pq.write_table(t.slice(0, cut), f"{land}/market_quotes_a.parquet")
    root = str(tmp_path / "board")
    boards.start_board(stream_table(spark, land, "market_quotes"), root)
    pq.write_table(t.slice(cut), f"{land}/market_quotes_b.parquet")
    boards.start_board(stream_table(spark, land, "market_quotes"), root)
    got = spark.read.parquet(f"{root}/board").select(*boards.BOARD_COLUMNS)
    assert rows(got) == rows(raw_zone.daily_top_n(spark, odd))
    batches = spark.read.parquet(f"{root}/arrived").select("batch_id").distinct().count()
    assert batches == 2


def test_price_jumps_across_batches(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    land_in_parts(spark, odd, "market_quotes", land, 3)
    root = str(tmp_path / "jumps")
    monitors.start_price_jumps(stream_table(spark, land, "market_quotes", max_files=1), root)
    assert rows(monitors.price_jumps(spark, root)) == rows(monitors.price_jump_alerts(spark, odd))


def test_new_coins_alerted_once_across_batches(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    land_in_parts(spark, odd, "market_quotes", land, 3)
    root = str(tmp_path / "coins")
    known = spark.read.parquet(f"{odd}/asset_dim.parquet")
    monitors.start_new_coins(stream_table(spark, land, "market_quotes", max_files=1), known, root)
    got = spark.read.parquet(f"{root}/alerts").drop("batch_id")
    assert got.count() == got.select("coin_id").distinct().count()
    assert rows(got) == rows(monitors.new_coin_alerts(spark, odd))


def test_hourly_windows_across_batches(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    land_in_parts(spark, odd, "market_quotes", land, 3)
    root = str(tmp_path / "hourly")
    monitors.start_hourly_windows(stream_table(spark, land, "market_quotes", max_files=1), root)
    assert rows(monitors.all_windows(spark, root)) == rows(monitors.hourly_price_windows(spark, odd))


def test_incremental_ingest_equals_batch_load(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    land_in_parts(spark, odd, "snapshot_files", land, 3)
    root = str(tmp_path / "ingest")
    wh = Warehouse(spark, f"{root}/warehouse")
    ingest.start_ingest(stream_table(spark, land, "snapshot_files", max_files=1), root, wh)
    current = spark.read.parquet(f"{root}/current").select(*ingest.INGEST_COLUMNS)
    assert current.count() == sum(r["data_rows"] for r in raw_zone_daily_counts(spark, odd).collect())
    one = Warehouse(spark, str(tmp_path / "one"))
    one.load(current.drop("file_id"))
    for t in ("stage", "asset_dim", "date_dim"):
        a = wh.read(t).drop("insert_ts")
        b = one.read(t).drop("insert_ts")
        assert rows(a) == rows(b), t
    assert rows(wh.facts()) == rows(one.facts())
    rejected = read_sink(spark, f"{root}/rejected", "file_id long, problem string")
    assert rejected.where(F.col("problem").isNull()).count() == 0


def test_ingest_rejects_bad_copies_and_keeps_latest_valid(spark, tmp_path):
    # Landed files made up for the test: a valid copy, a later revised copy, a later
    # copy with a bad number, a swapped header, an empty coin_id and a header-only file.
    head = "coin_id,symbol,name,price_usd,price_change_percentage_24h,market_cap_usd,volume_24h_usd,market_cap_rank,snapshot_date\r\n"
    files = [
        (1, "raw/crypto_snapshot_2024-01-05_1.csv", "2024-01-05 01:00:00", head + 'a,aa,"A, ""x""",1.5,,100,10,1,2024-01-05\r\n'),
        (2, "raw/crypto_snapshot_2024-01-05_1.csv", "2024-01-05 02:00:00", "\ufeff" + head + "a,aa,A2,1.6,,110,10,1,2024-01-05\r\n"),
        (3, "raw/crypto_snapshot_2024-01-05_1.csv", "2024-01-05 03:00:00", head + "a,aa,A3,oops,,110,10,1,2024-01-05\r\n"),
        (4, "raw/crypto_snapshot_2024-01-06_1.csv", "2024-01-06 01:00:00", head.replace("symbol,name", "name,symbol") + "b,B,bb,1,,1,1,1,2024-01-06\r\n"),
        (5, "raw/crypto_snapshot_2024-01-06_2.csv", "2024-01-06 02:00:00", head + ",bb,B,1,,1,1,1,2024-01-06\r\n"),
        (6, "raw/crypto_snapshot_2024-01-06_3.csv", "2024-01-06 03:00:00", head),
    ]
    land = tmp_path / "land"
    land.mkdir()
    table = pa.table({
        "file_id": pa.array([f[0] for f in files], pa.int64()),
        "path": pa.array([f[1] for f in files]),
        "dt": pa.array([dt.date.fromisoformat(f[1][20:30]) for f in files], pa.date32()),
        "landed_at": pa.array([dt.datetime.fromisoformat(f[2]).replace(tzinfo=dt.timezone.utc) for f in files],
                              pa.timestamp("us", tz="UTC")),
        "content": pa.array([f[3] for f in files]),
    })
    pq.write_table(table, str(land / "snapshot_files.parquet"))
    root = str(tmp_path / "ingest")
    wh = Warehouse(spark, f"{root}/warehouse")
    ingest.start_ingest(stream_table(spark, str(land), "snapshot_files"), root, wh)
    cur = [(r.file_id, r.coin_id, r.name, r.price_usd) for r in spark.read.parquet(f"{root}/current").collect()]
    assert cur == [(2, "a", "A2", 1.6)]
    rej = {r.file_id: r.problem for r in read_sink(spark, f"{root}/rejected", "file_id long, problem string").collect()}
    assert rej == {3: "value", 4: "header", 5: "coin_id"}
    assert [r.coin_id for r in wh.assets().collect()] == ["a"]


def test_price_jumps_resume_after_restart(spark, odd, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    t = pq.read_table(f"{odd}/market_quotes.parquet").sort_by("landed_at")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), str(land / "market_quotes_a.parquet"))
    root = str(tmp_path / "jumps")
    monitors.start_price_jumps(stream_table(spark, str(land), "market_quotes"), root)
    pq.write_table(t.slice(half), str(land / "market_quotes_b.parquet"))
    monitors.start_price_jumps(stream_table(spark, str(land), "market_quotes"), root)
    assert rows(monitors.price_jumps(spark, root)) == rows(monitors.price_jump_alerts(spark, odd))
    assert spark.read.parquet(f"{root}/prices").select("batch_id").distinct().count() == 2


def test_late_rows_correct_earlier_price_jumps(spark, tmp_path):
    """Made-up prices: a late file lies between rows of one day and of two days."""
    land, root = tmp_path / "land", str(tmp_path / "jumps")
    land.mkdir()

    def arrive(name, prices):
        day = dt.date(2024, 1, 1)
        spark.createDataFrame([("a", "f", i, dt.datetime(2024, 1, *at), day, p) for i, (at, p) in enumerate(prices)],
                              "coin_id string, source_file string, line_no int, landed_at timestamp, "
                              "snapshot_date date, price_usd double").write.parquet(str(land / f"market_quotes_{name}.parquet"))
        monitors.start_price_jumps(stream_table(spark, str(land), "market_quotes*"), root)
        return [(r.landed_at.day, r.landed_at.hour, r.prev_price, r.price_usd)
                for r in monitors.price_jumps(spark, root).orderBy("landed_at").collect()]

    assert arrive("a", [((1, 8), 100.0), ((1, 12), 150.0), ((3, 9), 155.0)]) == [(1, 12, 100.0, 150.0)]
    late = arrive("b", [((1, 10), 140.0), ((2, 9), 300.0)])
    assert late == [(1, 10, 100.0, 140.0), (2, 9, 150.0, 300.0), (3, 9, 300.0, 155.0)]


@pytest.mark.parametrize("job, table", [
    (ingest.incremental_snapshot_ingest, "snapshot_files"), (boards.live_top_n_board, "market_quotes"),
    (monitors.hourly_price_windows, "market_quotes"), (monitors.response_health_stream, "market_responses"),
    (monitors.price_jump_alerts, "market_quotes")])
def test_streams_over_empty_tables(spark, odd, tmp_path, job, table):
    for name in {table, "asset_dim", "date_dim"}:
        pq.write_table(pq.read_table(f"{odd}/{name}.parquet").slice(0, 0), str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_a_date_replaced_by_a_file_without_records_becomes_empty(spark, tmp_path):
    from tests.test_warehouse import GOLDEN
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.land(spark.createDataFrame(GOLDEN, STAGE_SCHEMA))
    ingest.start_raw_zone_ingest(spark, wh.raw_root, wh, str(tmp_path / "checkpoint"))
    assert wh.read("fact").count() == 7
    (tmp_path / "wh/raw/dt=2024-01-07/later.csv").write_text(",".join(STAGE_SCHEMA.fieldNames()) + "\n")
    for file in (tmp_path / "wh/raw/dt=2024-01-07").glob("*part-*"):
        file.unlink()
    ingest.start_raw_zone_ingest(spark, wh.raw_root, wh, str(tmp_path / "checkpoint"))
    assert wh.read("fact").count() == 4


def test_raw_zone_stream_equals_batch_load_and_resumes(spark, tmp_path):
    from tests.test_warehouse import GOLDEN
    golden = spark.createDataFrame(GOLDEN, STAGE_SCHEMA)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first_two = golden.where(F.col("snapshot_date") < F.lit("2024-01-07").cast("date"))
    wh.land(first_two)
    ingest.start_raw_zone_ingest(spark, wh.raw_root, wh, str(tmp_path / "checkpoint"))
    assert wh.read("fact").count() == 4
    wh.land(golden.where(F.col("snapshot_date") == F.lit("2024-01-07").cast("date")))
    ingest.start_raw_zone_ingest(spark, wh.raw_root, wh, str(tmp_path / "checkpoint"))
    one = Warehouse(spark, str(tmp_path / "one"))
    one.load(golden)
    assert rows(wh.facts()) == rows(one.facts())
    assert rows(wh.assets()) == rows(one.assets())
    assert rows(wh.read("stage")) == rows(one.read("stage"))


def test_board_refreshes_a_date_dropped_by_a_revised_copy(spark, tmp_path):
    # Made-up landings: a file first lists a coin on two dates; its revised copy
    # keeps only the second date, so the first date's board must lose the coin.
    land = tmp_path / "land"
    land.mkdir()
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int32()), ("coin_id", pa.string()),
                        ("symbol", pa.string()), ("name", pa.string()), ("price_usd", pa.float64()),
                        ("price_change_percentage_24h", pa.float64()), ("market_cap_usd", pa.float64()),
                        ("volume_24h_usd", pa.float64()), ("market_cap_rank", pa.int64()),
                        ("snapshot_date", pa.date32()), ("landed_at", pa.timestamp("us", tz="UTC"))])
    d1, d2 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    t1 = dt.datetime(2024, 1, 6, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 7, 1, tzinfo=dt.timezone.utc)

    def rows_of(items):
        cols = list(zip(*items))
        return pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)

    first = rows_of([("raw/f.csv", 1, "a", "a", "A", 1.0, None, 10.0, None, 1, d1, t1),
                     ("raw/f.csv", 2, "a", "a", "A", 1.0, None, 10.0, None, 1, d2, t1),
                     ("raw/g.csv", 1, "b", "b", "B", 1.0, None, 5.0, None, 2, d1, t1)])
    revised = rows_of([("raw/f.csv", 1, "a", "a", "A", 1.1, None, 11.0, None, 1, d2, t2)])
    pq.write_table(first, str(land / "market_quotes_a.parquet"))
    root = str(tmp_path / "board")
    boards.start_board(stream_table(spark, str(land), "market_quotes"), root)
    pq.write_table(revised, str(land / "market_quotes_b.parquet"))
    boards.start_board(stream_table(spark, str(land), "market_quotes"), root)
    got = {(r.snapshot_date, r.position): r.coin_id for r in spark.read.parquet(f"{root}/board").collect()}
    assert got == {(d1, 1): "b", (d2, 1): "a"}
