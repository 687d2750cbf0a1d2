"""Structured Streaming over log lines as their files land.

Log files land in a folder as Parquet files with the columns of
``access_lines`` (line_id, file_path, value, received_at).  Every stream
here reads that folder with the file source, which processes files in the
order they landed and records its progress in the query's checkpoint.

Sinks are written by ``foreachBatch`` into ``<out>/batch_id=<n>`` with
overwrite, so a micro-batch replayed after a restart replaces its own
output: every line is counted exactly once.  Streams write per-batch partial
aggregates and merge them when read (sums, sketch unions, session chaining);
they hold no state between batches, so a file that lands days late is still
counted in full.  The hostile-address alert stream merges them in each
micro-batch, so it can raise an alert as soon as a minute qualifies.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logsift.functions import values as V
from logsift.functions.line import PARSED_FIELDS
from logsift.operators.lineage import staging
from logsift.operators.parse import FIELDS, split_fielded, with_fields
from logsift.operators.sessions import chain_pieces, session_pieces
from logsift.plans.jobs import CURATED_COLUMNS, curate, user_activity_rows

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def read_landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the lines in files landing under ``landing_dir``."""
    reader = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        # A file counts whenever it arrives, however old its modification time.
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def counted_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose time reads: source, time ``t``, and the
    parsed ip, email and status_code."""
    fielded = with_fields(lines)
    f = F.col(FIELDS)

    def get(name: str):
        return F.get(f, PARSED_FIELDS.index(name))

    return fielded.where(f.isNotNull()).select(
        V.source_of_path(F.col("file_path")).alias("source"),
        V.log_time(get("time")).alias("t"),
        get("ip").alias("ip"),
        get("email").alias("email"),
        get("status_code").alias("status_code"),
    ).where(F.col("t").isNotNull())


def _idempotent_writer(out_dir: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return write


def _trigger(writer, continuous: bool):
    """Run until the landed files are processed, or keep running with a
    one-minute micro-batch when ``continuous``."""
    return writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)


def _start(stream: DataFrame, out_dir: str, checkpoint_dir: str, transform, continuous: bool = False) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        _idempotent_writer(out_dir, transform)
    )
    return _trigger(writer, continuous).start()


def _read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All batch outputs under ``out_dir`` (empty with ``schema`` if none)."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(out_dir).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


@contextmanager
def _parsed_once(batch: DataFrame):
    """``(good, bad)`` lines of a batch for the length of a ``with`` block.

    Both are read from a copy under the session's checkpoint folder, so the
    lines are parsed once and no task reads more than one split of it, however
    large the landed files are.  A well-formed line is kept as its fields alone."""
    raw = batch.select("line_id", "file_path", "value")
    fielded = with_fields(raw).withColumn("value", F.when(F.col(FIELDS).isNull(), F.col("value")))
    with staging(fielded, "lines") as parsed:
        yield split_fielded(parsed, raw.columns)


# ------------------------------------------------------- requests per minute


def start_requests_per_minute(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Per-batch request counts per (source, minute)."""

    def partial(batch: DataFrame) -> DataFrame:
        lines = counted_lines(batch)
        return lines.groupBy("source", V.floor_time(F.col("t"), 60).alias("minute")).agg(
            F.count(F.lit(1)).alias("requests")
        )

    return _start(
        read_landed_lines(spark, landing_dir, max_files_per_trigger), out_dir, checkpoint_dir, partial, continuous
    )


def requests_per_minute(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests per (source, minute) over every batch written so far."""
    parts = _read_batches(spark, out_dir, "source string, minute timestamp_ntz, requests bigint")
    return parts.groupBy("source", "minute").agg(F.sum("requests").cast("bigint").alias("requests"))


# ------------------------------------------------------------- error rates


def start_error_rate(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Per-batch request and server-error counts per (source, 5 minutes)."""

    def partial(batch: DataFrame) -> DataFrame:
        lines = counted_lines(batch)
        return lines.groupBy("source", V.floor_time(F.col("t"), 300).alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code").startswith("5")).alias("server_errors"),
        )

    return _start(
        read_landed_lines(spark, landing_dir, max_files_per_trigger), out_dir, checkpoint_dir, partial, continuous
    )


def error_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    """Five-minute server-error rates per source over every batch so far."""
    parts = _read_batches(
        spark, out_dir, "source string, window_start timestamp_ntz, requests bigint, server_errors bigint"
    )
    sums = parts.groupBy("source", "window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.sum("server_errors").cast("bigint").alias("server_errors")
    )
    return sums.withColumn("error_rate", (F.col("server_errors") / F.col("requests")).cast("double"))


# ------------------------------------------------------ active users per hour


def start_active_users_hourly(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    lg_nom_entries: int = 14,
    continuous: bool = False,
) -> StreamingQuery:
    """Per-batch theta sketches of signed-in e-mails per hour."""

    def partial(batch: DataFrame) -> DataFrame:
        lines = counted_lines(batch).where(F.col("email") != "-")
        return lines.groupBy(V.floor_time(F.col("t"), 3600).alias("hour")).agg(
            F.theta_sketch_agg("email", lg_nom_entries).alias("sketch")
        )

    return _start(
        read_landed_lines(spark, landing_dir, max_files_per_trigger), out_dir, checkpoint_dir, partial, continuous
    )


def active_users_hourly(spark: SparkSession, out_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct signed-in users per hour: the union of every
    batch's sketch, exact below ``2**lg_nom_entries`` users."""
    parts = _read_batches(spark, out_dir, "hour timestamp_ntz, sketch binary")
    return parts.groupBy("hour").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_nom_entries)).cast("bigint").alias("users_estimate")
    )


# ------------------------------------------------------------------ sessions


def start_session_pieces(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    gap_seconds: int = 1800,
    continuous: bool = False,
) -> StreamingQuery:
    """Per-batch session pieces: first and last time and count per
    (e-mail, bucket as wide as the gap)."""

    def partial(batch: DataFrame) -> DataFrame:
        lines = counted_lines(batch).where(F.col("email") != "-")
        pieces = session_pieces(lines, "email", "t", gap_seconds, {"requests": F.count(F.lit(1))})
        return pieces.withColumnRenamed("_bucket", "bucket")

    return _start(
        read_landed_lines(spark, landing_dir, max_files_per_trigger), out_dir, checkpoint_dir, partial, continuous
    )


def sessions(spark: SparkSession, out_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per e-mail from all pieces so far: pieces of the same bucket
    merge, then pieces chain while the gap is at most ``gap_seconds``, so a
    late line joins or merges sessions as if it had arrived on time.  Pieces
    are brought together by e-mail once, for both steps."""
    parts = _read_batches(
        spark, out_dir, "email string, bucket bigint, _start timestamp_ntz, _end timestamp_ntz, requests bigint"
    )
    pieces = parts.repartition("email").groupBy("email", "bucket").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("requests").alias("requests")
    )
    out = chain_pieces(pieces, "email", gap_seconds, {"requests": "sum"})
    return out.select("email", "session_start", "session_end", F.col("requests").cast("bigint").alias("requests"))


# ------------------------------------------------------ hostile address alerts


def start_hostile_ip_alerts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    threshold: int = 60,
    continuous: bool = False,
) -> StreamingQuery:
    """Alerts for addresses with at least ``threshold`` lines in one minute.

    Each micro-batch writes its counts per (ip, minute), adds those of earlier
    batches for the minutes it touched, and emits the ones that now qualify.
    No line is ever too late or too early to count."""
    count_dir, alerts = os.path.join(out_dir, "counts"), os.path.join(out_dir, "alerts")
    schema = "ip string, minute timestamp_ntz, requests bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = counted_lines(batch).where(V.is_present(F.col("ip")))
        counts = lines.groupBy("ip", V.floor_time(F.col("t"), 60).alias("minute")).agg(F.count(F.lit(1)).alias("requests"))
        own = os.path.join(count_dir, f"batch_id={batch_id}")
        counts.write.mode("overwrite").parquet(own)
        touched = batch.sparkSession.read.schema(schema).parquet(own).select("ip", "minute")
        so_far = _read_batches(batch.sparkSession, count_dir, schema).join(touched, ["ip", "minute"], "left_semi")
        due = so_far.groupBy("ip", "minute").agg(F.sum("requests").alias("requests")).where(F.col("requests") >= threshold)
        due.write.mode("overwrite").parquet(os.path.join(alerts, f"batch_id={batch_id}"))

    landed = read_landed_lines(spark, landing_dir, max_files_per_trigger)
    return _trigger(landed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write), continuous).start()


def hostile_ip_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alerted (ip, minute) with its latest count."""
    parts = _read_batches(spark, os.path.join(out_dir, "alerts"), "ip string, minute timestamp_ntz, requests bigint")
    return parts.groupBy("ip", "minute").agg(F.max("requests").cast("bigint").alias("requests"))


# ------------------------------------------------------------- user activity


def start_user_activity(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """User-activity rows of each landed batch, plus its malformed lines in
    ``quarantine_dir``; both keyed by batch so a replay rewrites them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with _parsed_once(batch) as (good, bad):
            user_activity_rows(good).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
            bad.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}"))

    stream = read_landed_lines(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, continuous).start()


USER_ACTIVITY_SCHEMA = (
    "line_id bigint, source string, batch string, log_date date, ip string, request string, url string, "
    "status_code string, bytesize bigint, referer string, processing_time double, user_id string, "
    "datetime timestamp_ntz, browser string, os string, device string"
)


def user_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """All user-activity rows written so far."""
    return _read_batches(spark, out_dir, USER_ACTIVITY_SCHEMA)


# ------------------------------------------------------------ curation


def start_curation(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Curates each batch of newly landed raw files: well-formed lines are
    parsed, labelled, filtered and typed as the curation job does, written
    under ``out_dir`` per batch with source, batch and log_date, and
    malformed lines go to ``quarantine_dir``.  A restart resumes from the
    checkpoint; a replayed batch rewrites only its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = F.col("file_path")
        with _parsed_once(batch) as (good, bad):
            curated = curate(good.select("file_path", *PARSED_FIELDS)).select(
                *CURATED_COLUMNS,
                V.source_of_path(path).alias("source"),
                V.batch_of_path(path).alias("batch"),
                V.date_of_path(path).alias("log_date"),
            )
            curated.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
            bad.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}"))

    stream = read_landed_lines(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, continuous).start()


CURATED_SCHEMA = (
    "ip string, email string, request string, url string, status_code string, bytesize bigint, referer string, "
    "processing_time double, browser string, os string, device string, datetime timestamp_ntz, source string, "
    "batch string, log_date date"
)


def curated(spark: SparkSession, out_dir: str) -> DataFrame:
    """All curated rows written so far."""
    return _read_batches(spark, out_dir, CURATED_SCHEMA)
