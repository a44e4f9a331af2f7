"""Shared fixtures: one local Spark session in UTC, and the test table folder.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from txnguard import schemas, session


@pytest.fixture(scope="session")
def spark():
    spark = (SparkSession.builder.master("local[*]")
             .appName("txnguard-tests")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="txnguard-test-ckpt-"))
    session.configure(spark)
    yield spark


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="txnguard-test-")


BASE = dt.datetime(2026, 4, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def txn(tid, account, ttype, amount, seconds=0.0, balance=0.0, dest="Z", is_fraud=0):
    """A typed transaction row in topic field order."""
    return (tid, 1, ttype, amount, account, balance, 0.0, dest, 0.0, 0.0, is_fraud, 0,
            None if seconds is None else at(seconds))


def txns_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTION)
