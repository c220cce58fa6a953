"""Shared fixtures: one local Spark session, the test-data folder and builders of session rows."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from journeystats.sources import SESSIONS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("journeystats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="journeystats-tests-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


def product(name, category, qty=None, sku="SKU", price=1_000_000):
    return (sku, name, category, price, qty)


def hit(number, tid=None, revenue=None, products=(), kind="PAGE"):
    return (number, number * 1000, kind, ("/p", "Page"), (tid, revenue, "EUR" if tid else None), list(products))


def session(visitor, date, device="desktop", hits=None, visits=1, suffix=None, visit_id=1, country="France",
            os_="Windows", campaign="(not set)", medium="organic"):
    n_hits = None if hits is None else len(hits)
    return (
        visitor, visit_id, 1, visit_id, date, suffix or date,
        (visits, n_hits, None, None, None),
        ("google", medium, campaign),
        (device, os_, "Chrome", device != "desktop"),
        ("Europe", "Western Europe", country),
        hits,
    )


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, SESSIONS_SCHEMA)
