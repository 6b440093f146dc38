"""Shared fixtures: one local Spark session and the table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
TRIP_TABLES = ("trips", "trip_lines", "trip_messages", "leader_messages", "leader_writes")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(TEST_DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    path = os.path.join(TEST_DATA_DIR, "odd")
    return path if os.path.isdir(path) else os.path.join(TEST_DATA_DIR, "sf0.001")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TRIP_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def same_rows(actual, expected) -> bool:
    """Order-insensitive equality of two row lists (Rows or tuples)."""
    return sorted((tuple(r) for r in actual), key=_key) == sorted((tuple(r) for r in expected), key=_key)


def lines_frame(spark, files: dict[str, list[str]]):
    """A table of CSV lines (file_name, arrived, line_no, value) from text files."""
    from datetime import datetime, timedelta

    from tripflow.schemas import TRIP_LINE_SCHEMA

    rows = []
    for i, (name, lines) in enumerate(files.items()):
        arrived = datetime(2021, 3, 10) + timedelta(hours=i)
        rows += [(name, arrived, n + 1, text) for n, text in enumerate(lines)]
    return spark.createDataFrame(rows, TRIP_LINE_SCHEMA)
