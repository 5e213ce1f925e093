"""Shared fixtures: one local session and the folders of test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from quotestar.session import build_session
    return build_session("local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(DATA / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA / "odd")
