"""Copies of the raw logs that do not show who made a request."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.line import is_well_formed
from logsift.operators.lineage import fresh_path
from logsift.plans.repairs import write_daily_text
from logsift.sources import files, tables

# A quoted field from its first '?' on; group 1 is what stands before.
_QUERY_IN_QUOTES = r'(?s)\A("[^"\\?]*+(?:\\[^?][^"\\?]*+)*+\\?+)\?[^"\\]*+(?:\\.[^"\\]*+)*+"'


def keyed_hash(text: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text's UTF-8 bytes in lower-case hex."""
    block = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymised(value: Column, key: bytes) -> Column:
    """A well-formed line with keyed hashes for address, identifier and e-mail
    (whose case does not matter) and without the query strings of url and
    referer.  A missing marker stays."""
    parts = F.split(value, " ", 11)
    hidden = lambda token: F.when(token == "-", token).otherwise(keyed_hash(token, key))
    email = F.translate(parts[2], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat_ws(
        " ", hidden(parts[0]), hidden(parts[1]), hidden(email), parts[3], parts[4], parts[5], F.substring_index(parts[6], "?", 1),
        parts[7], parts[8], parts[9], F.regexp_replace(parts[10], _QUERY_IN_QUOTES, '$1"'),
    )


def pseudonymise_lines(lines: DataFrame, key: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Writes ``lines`` (line_id, file_path, value) as pseudonymised text per
    daily file, in order, and returns them.  Malformed lines, whose personal
    fields cannot be told apart, go to ``quarantine_dir`` as they are and must be
    kept as closely as the input.

    ``out_dir`` must not exist yet, so the input is never written over.  The key
    is in no output, but it is part of the query plan: with event logs on, set
    ``spark.sql.redaction.string.regex`` so that plans are not readable there."""
    lines = lines.select("line_id", "file_path", "value")
    good = is_well_formed(F.col("value"))
    files.write_quarantine(lines.where(~good), quarantine_dir)
    shared = lines.where(good).withColumn("value", pseudonymised(F.col("value"), key.encode()))
    # A file name that cannot be NULL lets the writer keep this order.
    named = shared.withColumn("file_path", F.coalesce("file_path", F.lit("")))
    write_daily_text(named.repartitionByRange("file_path", "line_id").sortWithinPartitions("file_path", "line_id"), out_dir)
    return shared


def pseudonymise_raw_logs(spark: SparkSession, tables_dir: str, key: str = "example-key") -> DataFrame:
    """The raw logs for analysts: each person is still recognisable as the same
    person, but not who it is.  Give a secret ``key`` of your own."""
    return pseudonymise_lines(tables.access_lines(spark, tables_dir), key, fresh_path(spark, "shared-logs"), fresh_path(spark, "quarantine"))
