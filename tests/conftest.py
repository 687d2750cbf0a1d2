"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the small
``odd`` set with nulls and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("access_lines", "parsed_requests", "curated_requests", "log_manifests", "agent_reviews")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("logsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logsift-ckpt-"))
    yield session


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con
