"""Typing of parsed string fields, and the rows whose fields will not type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import values as V


def with_datetime(df: DataFrame, time: str = "time") -> DataFrame:
    """Replaces ``time`` by ``datetime`` TIMESTAMP_NTZ (NULL if unreadable),
    in the same position."""
    return df.select(*[V.log_time(F.col(c)).alias("datetime") if c == time else F.col(c) for c in df.columns])


def with_bytesize(df: DataFrame) -> DataFrame:
    """bytesize as BIGINT: '-' is 0, digit strings their value, else NULL."""
    return df.withColumn("bytesize", V.byte_size(F.col("bytesize")))


def with_processing_time(df: DataFrame) -> DataFrame:
    """processing_time as DOUBLE seconds; '-' and junk are NULL."""
    return df.withColumn("processing_time", V.processing_seconds(F.col("processing_time")))


def with_user_id(df: DataFrame, email: str = "email") -> DataFrame:
    """Replaces ``email`` by ``user_id``, the text before its first '@',
    in the same position."""
    return df.select(*[V.user_id(F.col(c)).alias("user_id") if c == email else F.col(c) for c in df.columns])


def type_request_fields(df: DataFrame) -> DataFrame:
    """Time as a timestamp, byte size and processing time as numbers."""
    return with_processing_time(with_bytesize(with_datetime(df)))


def typing_rejects(df: DataFrame) -> DataFrame:
    """Rows with a present but unreadable time, byte size or processing time,
    with the sorted list of reasons."""
    checks = [
        ("bytesize", V.bytesize_is_bad(F.col("bytesize"))),
        ("processing_time", V.processing_time_is_bad(F.col("processing_time"))),
        ("time", V.time_is_bad(F.col("time"))),
    ]
    reasons = F.filter(
        F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]),
        lambda r: r.isNotNull(),
    )
    return (
        df.select("file_path", "time", "bytesize", "processing_time", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
