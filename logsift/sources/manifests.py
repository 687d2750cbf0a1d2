"""Manifests: hand-typed lists of the daily files of a source and batch.

A manifest ``meta/<source>_log/<batch>/<source>_filename.txt`` lists files of
folder ``<source>_log/log_<batch>/``.  Entries are trimmed of spaces, tabs and
carriage returns; blank entries are ignored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.operators.joins import broadcast_if_small


def listed_files(manifests: DataFrame) -> DataFrame:
    """One row per non-blank entry: file_path it names (repeats kept)."""
    folder = F.regexp_extract("manifest_path", r"\Ameta/([^/]+)_log/([^/]+)/", 1)
    batch = F.regexp_extract("manifest_path", r"\Ameta/([^/]+)_log/([^/]+)/", 2)
    name = F.regexp_replace("entry", r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    return (
        manifests.select(F.concat(folder, F.lit("_log/log_"), batch, F.lit("/"), name).alias("file_path"), name.alias("name"))
        .where(F.col("name") != "")
        .select("file_path")
    )


def read_listed_files(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the files the manifests list, each file once, with source,
    batch and log_date attached.  Unlisted files are left out."""
    wanted = broadcast_if_small(listed_files(manifests).distinct())
    picked = lines.join(wanted, "file_path", "left_semi")
    path = F.col("file_path")
    return picked.select(
        "line_id",
        "file_path",
        "value",
        V.source_of_path(path).alias("source"),
        V.batch_of_path(path).alias("batch"),
        V.date_of_path(path).alias("log_date"),
    )


def reconcile(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file listed or present: how often it is listed, its line rows and
    status 'ok', 'missing' (listed, no lines) or 'unlisted'."""
    listed = listed_files(manifests).groupBy("file_path").agg(F.count(F.lit(1)).cast("int").alias("listed_times"))
    present = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_rows"))
    both = listed.join(present, "file_path", "full_outer")
    return both.select(
        "file_path",
        F.coalesce("listed_times", F.lit(0)).cast("int").alias("listed_times"),
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        F.when(F.col("listed_times").isNotNull() & F.col("line_rows").isNotNull(), F.lit("ok"))
        .when(F.col("listed_times").isNotNull(), F.lit("missing"))
        .otherwise(F.lit("unlisted"))
        .alias("status"),
    )


def _exists(spark, path: str) -> bool:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file))


def read_manifest_files(spark, root: str, sources=None, batches=None) -> DataFrame:
    """Lines of exactly the daily files that the manifest files under
    ``root`` list (``meta/<source>_log/<batch>/<source>_filename.txt``),
    each file once, in one multi-file text scan, with source, batch and
    log_date; all sources and batches unless some are named.  Listed files that do not exist add nothing; only the file
    names, never the log lines, pass through the driver."""
    empty = spark.createDataFrame([], "file_path string, value string, source string, batch string, log_date date")
    try:
        texts = spark.read.text(f"{root}/meta/*_log/*/*_filename.txt")
    except AnalysisException:
        return empty
    entries = texts.select(F.col("_metadata.file_path").alias("manifest_path"), F.col("value").alias("entry"))
    for place, wanted in ((1, sources), (2, batches)):
        if wanted is not None:
            entries = entries.where(F.regexp_extract("manifest_path", r"meta/([^/]+)_log/([^/]+)/", place).isin(*wanted))
    rel = F.regexp_extract("manifest_path", r"meta/([^/]+_log/[^/]+/[^/]+)\z", 1)
    tables_form = entries.select(F.concat(F.lit("meta/"), rel).alias("manifest_path"), "entry")
    names = sorted({r["file_path"] for r in listed_files(tables_form).distinct().collect()})
    if not names:
        return empty
    # Paths are given one by one, so no other file or folder is listed or opened.
    present = [path for path in (f"{root}/{name}" for name in names) if _exists(spark, path)]
    if not present:
        return empty
    lines = spark.read.text(present).select(F.col("_metadata.file_path").alias("file_path"), "value")
    path = F.col("file_path")
    return lines.select(
        "file_path",
        "value",
        V.source_of_path(path).alias("source"),
        V.batch_of_path(path).alias("batch"),
        V.date_of_path(path).alias("log_date"),
    )
