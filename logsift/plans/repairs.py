"""Mending delivered logs: lines that can still be read, lines delivered more
than once, and what a repeated curation run changed.

Functions take ``(spark, tables_dir)``, write their outputs to fresh folders on
the session's shared storage and return the rows; ``*_SQL`` constants state the
same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.line import PARSED_FIELDS
from logsift.operators.joins import broadcast_if_small, null_safe_keys
from logsift.operators.lineage import fresh_path, staged
from logsift.operators.parse import FIELDS, split_fielded, split_malformed, with_recovered_fields
from logsift.operators.runs import FILE_KEYS
from logsift.plans.line_reports import LINE_SQL
from logsift.sources import files, tables


def recover_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """The malformed ``lines`` (line_id, file_path, value) that can be read once
    the url may hold spaces and the user agent quotes, as parsed rows.  The rest
    goes to ``quarantine_dir``.  Only malformed lines are written in between."""
    _, bad = split_malformed(lines.select("line_id", "file_path", "value"))
    tried = staged(with_recovered_fields(bad), "malformed")
    recovered, rest = split_fielded(tried, bad.columns)
    files.write_quarantine(rest, quarantine_dir)
    return recovered


def recover_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests recovered from malformed lines, with line_id and file_path; the
    lines that stay unreadable are quarantined."""
    return recover_lines(tables.access_lines(spark, tables_dir), fresh_path(spark, "quarantine"))


_RECOVERY_SQL = (
    r"""^([^ ]+) ([^ ]+) ([^ ]+) \[([^ ]*) [^ ]*\] ([^ ]+) (.+?) (-|HTTP/[^ ]+) ([0-9]{3}) ([0-9]+|-) """
    r'''"((?:[^"\\]|\\.)*)" "((?:[^\\]|\\.)*)" "((?:[^"\\]|\\[^"])*)" (-|[0-9]+(?:\.[0-9]+)?)$'''
)

RECOVER_MALFORMED_LINES_SQL = (
    "select line_id, file_path, "
    + ", ".join(f"f.{n} as {n}" for n in PARSED_FIELDS)
    + f" from (select line_id, file_path, regexp_extract(value, '{_RECOVERY_SQL}', ["
    + ", ".join(f"'{n}'" for n in PARSED_FIELDS)
    + f"], 's') as f from access_lines where regexp_matches(value, '{_RECOVERY_SQL}', 's')"
    + f" and not regexp_full_match(value, '{LINE_SQL}', 's'))"
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line_id once, ordered by line_id within its daily file.

    Lines are dealt by ranges of (file, line), so a large file takes several
    tasks, copies meet in one, and one shuffle serves both purposes."""
    dealt = lines.repartitionByRange("file_path", "line_id")
    kept = dealt.groupBy("file_path", "line_id").agg(F.first("value").alias("value"), F.first("received_at").alias("received_at"))
    return kept.sortWithinPartitions("file_path", "line_id").select("line_id", "file_path", "value", "received_at")


def write_daily_text(lines: DataFrame, out_dir: str) -> None:
    """Ordered ``lines`` as text, one folder ``file_path=...`` per daily file.
    Its part files, read by name, hold the lines in order.  ``out_dir`` must not
    exist yet, so no input is ever written over."""
    # A column that cannot be NULL keeps the writer from sorting anew by file.
    named = lines.select("value", F.coalesce("file_path", F.lit("")).alias("file_path"))
    named.write.mode("errorifexists").partitionBy("file_path").text(out_dir, lineSep="\n")


def deduplicate_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line once, however often its chunk was sent, also written
    as text per daily file."""
    kept = distinct_lines(tables.access_lines(spark, tables_dir))
    write_daily_text(kept, fresh_path(spark, "deduplicated"))
    return kept


DEDUPLICATE_RAW_LOGS_SQL = "select distinct line_id, file_path, value, received_at from access_lines"


def run_changes(curated: DataFrame, out_dir: str) -> DataFrame:
    """Compares the last curation run of each daily file with the one before.

    Returns, per file with at least two runs, both run ids and the kept, added
    and removed rows.  Rows are never paired: equal rows are counted with the
    sign of their run, and what does not cancel out was added or removed.  Those
    rows are written to ``out_dir`` with ``change`` and their number of
    ``copies``; only they and two counts per file are needed for the result."""
    runs = curated.groupBy(*FILE_KEYS, "written_at", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    newest = F.slice(F.sort_array(F.collect_list(F.struct("written_at", "run_id", "rows")), asc=False), 1, 2)
    pairs = runs.groupBy(*FILE_KEYS).agg(newest.alias("runs")).where(F.size("runs") == 2)
    pairs = staged(pairs.select(*FILE_KEYS, F.col("runs")[0].alias("latest"), F.col("runs")[1].alias("previous")), "runs")

    signs = broadcast_if_small(
        pairs.select(*FILE_KEYS, F.explode(F.array(F.struct("latest.*", F.lit(1).alias("sign")), F.struct("previous.*", F.lit(-1).alias("sign")))).alias("run"))
        .select(*FILE_KEYS, "run.written_at", "run.run_id", "run.sign")
    )
    same_run = null_safe_keys(curated, signs, (*FILE_KEYS, "written_at", "run_id"))
    values = [c for c in curated.columns if c not in ("run_id", "written_at")]
    balance = curated.join(signs, same_run).groupBy(*[curated[c] for c in values]).agg(F.sum("sign").alias("balance"))
    changed = balance.where("balance <> 0").select(
        *values, F.when(F.col("balance") > 0, "added").otherwise("removed").alias("change"), F.abs("balance").alias("copies")
    )
    files.write_partitioned_parquet(changed, out_dir, ["source", "log_date"], mode="errorifexists")
    aside = curated.sparkSession.read.schema(changed.schema).parquet(out_dir)
    counts = aside.groupBy(*FILE_KEYS).agg(
        *[F.sum(F.when(F.col("change") == how, F.col("copies")).otherwise(0)).alias(f"{how}_rows") for how in ("added", "removed")]
    )
    added, removed = (F.coalesce(f"{how}_rows", F.lit(0)).cast("long") for how in ("added", "removed"))
    return pairs.join(counts, list(FILE_KEYS), "left").select(
        *FILE_KEYS,
        F.col("previous.run_id").alias("previous_run_id"),
        F.col("latest.run_id").alias("latest_run_id"),
        (F.col("latest.rows") - added).alias("kept_rows"),
        added.alias("added_rows"),
        removed.alias("removed_rows"),
    )


def curation_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the last curation run of each daily file added, removed and kept
    against the run before; added and removed rows are written aside."""
    return run_changes(tables.curated_requests(spark, tables_dir), fresh_path(spark, "run-changes"))


CURATION_RUN_DIFF_SQL = """
with runs as (
    select source, log_date, written_at, run_id,
           row_number() over (partition by source, log_date order by written_at desc, run_id desc) as age
    from (select distinct source, log_date, written_at, run_id from curated_requests)
),
numbered as (
    select c.* exclude (run_id, written_at), r.age,
           row_number() over (partition by c.source, c.log_date, r.age, c.ip, c.email, c.request, c.url, c.status_code, c.bytesize,
                              c.referer, c.processing_time, c.browser, c.os, c.device, c.datetime, c.batch) as copy
    from curated_requests c join runs r
      on c.source = r.source and c.log_date = r.log_date and c.written_at = r.written_at and c.run_id = r.run_id
    where r.age <= 2
),
latest as (select * exclude (age) from numbered where age = 1),
previous as (select * exclude (age) from numbered where age = 2),
matched as (select source, log_date, count(*) as n from (select * from latest intersect select * from previous) group by all)
select p.source, p.log_date, p.run_id as previous_run_id, l.run_id as latest_run_id, coalesce(m.n, 0)::BIGINT as kept_rows,
       ((select count(*) from latest x where x.source = p.source and x.log_date = p.log_date) - coalesce(m.n, 0))::BIGINT as added_rows,
       ((select count(*) from previous x where x.source = p.source and x.log_date = p.log_date) - coalesce(m.n, 0))::BIGINT as removed_rows
from runs p join runs l on p.source = l.source and p.log_date = l.log_date and p.age = 2 and l.age = 1
left join matched m on m.source = p.source and m.log_date = p.log_date
"""
