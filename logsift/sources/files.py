"""Text and CSV sources and sinks for log files.

Comma CSV is read and written with ``"`` as both quote and escape character,
so a quote inside a field is written doubled and read back intact.  Writers
never write over their input, and the partitioned writers replace whole
partitions, which makes a rerun leave the same content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions import values as V
from logsift.functions.line import PARSED_FIELDS
from logsift.operators.parse import parse_lines

PARSED_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in PARSED_FIELDS])

# Column order of curated CSV files (no header).
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("bytesize", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("processing_time", T.DoubleType()),
        T.StructField("browser", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
)

_CSV = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per line of log text, with ``file_path`` of the file it came from."""
    return spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value")
    )


def read_space_delimited(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Log text as the 13 parsed string columns, quoted fields exactly as
    written.  Lines without all fields give no row; count them with
    :func:`logsift.operators.parse.split_malformed`."""
    return parse_lines(read_raw_logs(spark, paths)).select(*PARSED_FIELDS)


def read_parsed_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Headerless comma CSV of the 13 parsed fields, all strings."""
    return spark.read.schema(PARSED_SCHEMA).options(**_CSV).csv(list(paths))


# Partition columns of curated folders, declared so '01' stays a string.
CURATED_PARTITIONS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)


def read_converted_csv(spark: SparkSession, root: str) -> DataFrame:
    """The converted logs under ``root``: the 13 parsed fields with the
    source, batch and log_date of their folders."""
    return spark.read.schema(T.StructType(PARSED_SCHEMA.fields + CURATED_PARTITIONS.fields)).options(**_CSV).csv(root)


def read_curated_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Headerless comma CSV of the 12 curated columns, typed.  Partition
    folders such as ``source=web/batch=01/log_date=...`` become the columns
    source, batch (a string, so '01' keeps its zero) and log_date; files
    outside such folders give NULL there."""
    schema = T.StructType(CURATED_SCHEMA.fields + CURATED_PARTITIONS.fields)
    return (
        spark.read.schema(schema)
        .options(**_CSV)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(list(paths))
    )


def read_csv_inferred(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """CSV with inferred types and default ``_cN`` names."""
    return spark.read.options(**_CSV).option("inferSchema", "true").csv(list(paths))


def with_file_partition(df: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Adds source, batch and log_date taken from a daily file's path."""
    path = F.col(file_col)
    return df.withColumns(
        {"source": V.source_of_path(path), "batch": V.batch_of_path(path), "log_date": V.date_of_path(path)}
    )


def write_partitioned_csv(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("source", "batch", "log_date"),
    mode: str = "errorifexists",
) -> None:
    """Headerless comma CSV, one folder per partition value.

    ``mode='overwrite'`` replaces only the partitions present in ``df``.
    """
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .partitionBy(*partition_cols)
        .csv(path)
    )


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = "overwrite",
) -> None:
    """Parquet, one folder per partition value; overwrite replaces only the
    partitions present in ``df``, so a rerun leaves the same content."""
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


DAILY = ("source", "batch", "log_date")
#: Folder name of a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_files(spark: SparkSession, root: str, partition_cols: Sequence[str]) -> dict[tuple[str, ...], dict[str, str]]:
    """The data files of each partition under ``root``, as values in
    ``partition_cols`` to file names and their folder.  Only folders are listed,
    no file is opened; a folder that does not exist has no partitions."""
    try:
        paths = spark.read.text(root).inputFiles()
    except AnalysisException:
        return {}
    found: dict[tuple[str, ...], dict[str, str]] = {}
    for path in map(unquote, paths):
        *folders, name = path.split("/")
        values = [unquote(f.split("=", 1)[1]) for f, c in zip(folders[-len(partition_cols) :], partition_cols, strict=True) if f.startswith(f"{c}=")]
        if len(values) == len(partition_cols):
            found.setdefault(tuple(values), {})[name] = "/".join(folders)
    return found


def covered(df: DataFrame, partition_cols: Sequence[str] = DAILY) -> set[tuple[str, ...]]:
    """The distinct partition values of ``df``, as folder names show them."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)).alias(c) for c in partition_cols]
    return {tuple(r) for r in df.select(*values).distinct().collect()}


def overwrite_partitions(
    rows: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    write: Callable[[], None],
    stale: Callable[[set[tuple[str, ...]], set[tuple[str, ...]]], Iterable[tuple[str, ...]]],
    kind: str = "parquet",
) -> None:
    """Runs ``write``, which overwrites the partitions that ``rows`` have, and
    leaves those without rows that ``stale(written, held)`` names.

    Partitions were written if their files changed, so rows are not read again.
    An emptied partition is overwritten with a file without rows."""
    spark = rows.sparkSession
    before = partition_files(spark, root, partition_cols)
    write()
    held = partition_files(spark, root, partition_cols)
    written = {p for p, names in held.items() if names != before.get(p)}
    nothing = spark.createDataFrame([], rows.drop(*partition_cols).schema)
    for partition in sorted(set(stale(written, set(held))) & held.keys() - written):
        nothing.write.mode("overwrite").format(kind).save(next(iter(held[partition].values())))


def write_quarantine(bad: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Sets malformed or rejected rows aside as Parquet, one folder per daily
    file; overwriting replaces the files in ``bad`` and keeps all others."""
    write_partitioned_parquet(with_file_partition(bad), path, ["source", "batch", "log_date"], mode)
