"""The log jobs as queries over the stored tables.

Each function runs a job with its writing steps into fresh folders on the
session's shared storage and returns the rows the job produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators.lineage import fresh_path, staged
from logsift.plans import jobs
from logsift.sources import files, tables


def _curated(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    rows = staged(jobs.curate_with_partitions(tables.parsed_requests(spark, tables_dir), **rules), "curated")
    files.write_partitioned_csv(rows, fresh_path(spark, "curated-csv"))
    return rows


def curate_parsed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows of the parsed requests, written as partitioned CSV: valid
    rows (a time or a known protocol) of allowed browsers and known OS, typed,
    with source, batch and log_date."""
    return _curated(spark, tables_dir)


def curate_parsed_logs_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curation as intended: both time and protocol required, and devices
    Server and Other removed as well."""
    return _curated(spark, tables_dir, strict=True, exclude_devices=("Server", "Other"))


def user_activity_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed per-request rows of signed-in users from the raw lines, with
    agent labels and the source, batch and date of their file, as loaded into
    one table per source and batch; malformed lines are quarantined."""
    root = fresh_path(spark, "user-activity")
    jobs.load_user_activity(tables.access_lines(spark, tables_dir), root, fresh_path(spark, "quarantine"))
    expected, _ = jobs.user_activity(tables.access_lines(spark, tables_dir))
    return spark.read.schema(expected.schema).parquet(root).select(expected.columns)


def load_curated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily file's latest curation run, as loaded into the serving table
    of its source and batch."""
    rows, root = jobs.serving_rows(tables.curated_requests(spark, tables_dir)), fresh_path(spark, "serving")
    jobs.load_serving_tables(rows, root)
    return spark.read.schema(rows.schema).parquet(root).select(rows.columns)


def raw_logs_to_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the scheduled flow over all listed files and returns its row
    counts per stage (listed lines, well formed, valid, allowed browser,
    curated), source and batch."""
    return jobs.run_pipeline(spark, tables_dir, fresh_path(spark, "flow"))
