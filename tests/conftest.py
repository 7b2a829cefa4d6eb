"""Shared fixtures: a local Spark session, the test-data folder, DuckDB over the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from farebox.plans import marts

TRIP_TABLES = ("yellow_tripdata", "yellow_tripdata_recent", "green_tripdata", "zone_lookup")


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="farebox-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("farebox-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


_facts: dict[str, dict] = {}


def duck_with_facts(spark: SparkSession, root: str) -> duckdb.DuckDBPyConnection:
    """The same, with the trip fact and monthly revenue as Spark builds them, for SQL that starts from these."""
    if root not in _facts:
        _facts[root] = {name: getattr(marts, name)(spark, root).toArrow() for name in ("fact_trips", "fact_trips_monthly")}
    con = duck(root)
    for name, table in _facts[root].items():
        con.register(name, table)
    return con


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the landed tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TRIP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
