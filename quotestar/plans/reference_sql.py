"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, over the tables registered as views under their own names. The tests
compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
