"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import time

import pytest

from seatledger.session import local_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    return local_session("*", 8)


@pytest.fixture(scope="session")
def tables(spark):
    from seatledger.tables import load_tables
    return load_tables(spark, data_dir("sf0.01"))
