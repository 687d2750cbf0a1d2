"""Readers for the stored log tables.

Each table is Parquet: one file ``<name>.parquet`` or a folder of part files
under ``tables_dir``.  Readers select the documented columns only, so the
scan prunes everything else and later filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES = ("line_id", "file_path", "value", "received_at")
PARSED_REQUESTS = (
    "ip",
    "identifier",
    "email",
    "time",
    "request",
    "url",
    "protocol",
    "status_code",
    "bytesize",
    "referer",
    "user_agent",
    "go_agent",
    "processing_time",
    "file_path",
)
CURATED_REQUESTS = (
    "ip",
    "email",
    "request",
    "url",
    "status_code",
    "bytesize",
    "referer",
    "processing_time",
    "browser",
    "os",
    "device",
    "datetime",
    "source",
    "batch",
    "log_date",
    "run_id",
    "written_at",
)
LOG_MANIFESTS = ("manifest_path", "line_no", "entry")
AGENT_REVIEWS = ("review_id", "user_agent", "device_class", "reviewed_at", "reviewer")


def table_path(tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet`` if present, else ``<tables_dir>/<name>``."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(single):
        return single
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """A stored table, selected down to ``columns``; ``<name>.parquet`` is
    tried first, then a folder ``<name>``, on any file system."""
    try:
        df = spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException:
        df = spark.read.parquet(os.path.join(tables_dir, name))
    return df.select(*columns) if columns else df


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log text, one row per line, with the daily file it came from."""
    return read_table(spark, tables_dir, "access_lines", ACCESS_LINES)


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 parsed string fields of earlier lines, plus ``file_path``."""
    return read_table(spark, tables_dir, "parsed_requests", PARSED_REQUESTS)


def curated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, labelled rows written by curation runs, awaiting load."""
    return read_table(spark, tables_dir, "curated_requests", CURATED_REQUESTS)


def log_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-typed lists of daily file names per source and batch."""
    return read_table(spark, tables_dir, "log_manifests", LOG_MANIFESTS)


def agent_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User agents labelled by hand with a device class."""
    return read_table(spark, tables_dir, "agent_reviews", AGENT_REVIEWS)
