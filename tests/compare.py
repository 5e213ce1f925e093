"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["market_quotes", "market_responses", "snapshot_files", "metadata_responses",
          "asset_dim", "date_dim", "snapshot_fact"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _floats_close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return abs(x - y) <= 1e-7 * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_floats_close(p, q) for p, q in zip(a[1], b[1]))
    return False


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    """The Spark rows equal the SQL rows as multisets (columns by name, floats to ~1e-7)."""
    cols, expected = duck_rows(folder, sql)
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    idx = [cols.index(c) for c in got_cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in expected]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    missing = Counter(exp) - Counter(got)
    extra = Counter(got) - Counter(exp)
    if not missing and not extra:
        return
    # Fall back to tolerant matching of the leftover rows.
    left = list(extra.elements())
    for row in missing.elements():
        for i, cand in enumerate(left):
            if all(_floats_close(a, b) for a, b in zip(row, cand)):
                left.pop(i)
                break
        else:
            raise AssertionError(f"row {row} not produced; e.g. extra {left[:3]}")
