"""Shared fixtures: one local Spark session per test run and the test data folders.

Data-backed tests read the folder named by ``TEST_DATA_DIR``, which holds the
``sf0.001``, ``sf0.01`` and ``odd`` table folders; they are skipped without it.
"""

from __future__ import annotations

import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from marquee.session import build_session

    session = build_session("local[4]", app_name="marquee-tests", shuffle_partitions=8)
    yield session
    session.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
