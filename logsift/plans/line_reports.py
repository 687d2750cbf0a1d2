"""Reports over raw access lines and the manifests that list their files.

``access_lines`` holds one row per delivered line: ``line_id`` (ingest
offset), ``file_path`` (the daily file), ``value`` (the text) and
``received_at``.  Rows equal in ``line_id`` are copies from re-delivered
chunks.  Functions take ``(spark, tables_dir)``; ``*_SQL`` constants state
the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.functions.line import PARSED_FIELDS
from logsift.operators.lineage import fresh_path
from logsift.operators.parse import FIELDS, split_malformed, with_fields
from logsift.plans.jobs import split_staged
from logsift.sources import files, tables
from logsift.sources.manifests import read_listed_files as read_listed, reconcile

# DuckDB: a line of the 14-part access-log grammar, groups 1..13 the fields.
LINE_SQL = (
    r"""^([^ ]+) ([^ ]+) ([^ ]+) \[([^ ]*) [^ ]*\] ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) """
    r'''"((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)" ([^ ]+)$'''
)

# DuckDB: date in the 'access_<YYYY-MM-DD>.txt' name of a daily file.
FILE_DATE_SQL = r"try_cast(regexp_extract(file_path, 'access_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 1) as DATE)"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_lines(spark, tables_dir)


def _count():
    return F.count(F.lit(1))


def convert_raw_logs_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines split into the 13 parsed string fields, with line_id
    and file_path; quoted fields exactly as written, the zone offset dropped.
    The rows are written as headerless CSV per daily file and malformed lines
    are quarantined, both to fresh folders on the session's shared storage."""
    good, bad = split_staged(_lines(spark, tables_dir))
    parts = files.with_file_partition(good).select(*PARSED_FIELDS, "source", "batch", "log_date")
    files.write_partitioned_csv(parts, fresh_path(spark, "converted"))
    files.write_quarantine(bad, fresh_path(spark, "quarantine"))
    return good


_FIELD_NAMES_SQL = "[" + ", ".join(f"'{n}'" for n in PARSED_FIELDS) + "]"

CONVERT_RAW_LOGS_TO_CSV_SQL = (
    "select line_id, file_path, "
    + ", ".join(f"f.{n} as {n}" for n in PARSED_FIELDS)
    + f" from (select line_id, file_path, regexp_extract(value, '{LINE_SQL}', {_FIELD_NAMES_SQL}) as f"
    + f" from access_lines where regexp_full_match(value, '{LINE_SQL}'))"
)


def quarantine_bad_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: lines, malformed lines and their share; the malformed
    lines are set aside in a fresh folder on the session's shared storage."""
    return quarantine_bad_lines(spark, tables_dir, fresh_path(spark, "quarantine"))


QUARANTINE_BAD_LINES_REPORT_SQL = f"""
select file_path, count(*)::BIGINT as lines,
       count(*) filter (where not coalesce(regexp_full_match(value, '{LINE_SQL}'), false))::BIGINT as malformed,
       (count(*) filter (where not coalesce(regexp_full_match(value, '{LINE_SQL}'), false)) / count(*))::DOUBLE as malformed_share
from access_lines group by file_path
"""


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes malformed lines with line_id and file_path to ``out_dir`` and
    returns the per-file report."""
    lines = _lines(spark, tables_dir).select("line_id", "file_path", "value")
    files.write_quarantine(split_malformed(lines)[1], out_dir)
    written = spark.read.schema("file_path string").parquet(out_dir)
    malformed = written.groupBy("file_path").agg(_count().alias("malformed"))
    report = lines.groupBy("file_path").agg(_count().alias("lines")).join(malformed, "file_path", "left").fillna(0, ["malformed"])
    return report.withColumn("malformed_share", (F.col("malformed") / F.col("lines")).cast("double"))


def late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: well-formed lines with a readable time, those whose
    request date is before the file's date, and the largest lag in days."""
    fielded = with_fields(_lines(spark, tables_dir).select("file_path", "value"))
    t = V.log_time(F.get(F.col(FIELDS), PARSED_FIELDS.index("time")))
    checked = fielded.select("file_path", F.to_date(t).alias("_day"), V.date_of_path(F.col("file_path")).alias("_file_day"))
    is_checked = F.col("_day").isNotNull()
    late = is_checked & (F.col("_day") < F.col("_file_day"))
    return checked.groupBy("file_path").agg(
        F.count_if(is_checked).alias("checked_lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, F.datediff("_file_day", "_day"))).cast("int").alias("max_days_late"),
    )


LATE_LINES_PER_FILE_SQL = f"""
with t as (
    select file_path, {FILE_DATE_SQL} as file_day,
           case when regexp_full_match(value, '{LINE_SQL}') then
               case when regexp_full_match(regexp_extract(value, '{LINE_SQL}', 4),
                        '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                    then try_strptime(regexp_extract(value, '{LINE_SQL}', 4), '%d/%b/%Y:%H:%M:%S')::DATE end
           end as day
    from access_lines
)
select file_path, count(day)::BIGINT as checked_lines, count(*) filter (where day < file_day)::BIGINT as late_lines,
       max(case when day < file_day then datediff('day', day, file_day) end)::INTEGER as max_days_late
from t group by file_path
"""


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: rows, distinct line ids and the extra copies."""
    return (
        _lines(spark, tables_dir)
        .groupBy("file_path")
        .agg(_count().alias("rows"), F.count_distinct("line_id").alias("distinct_lines"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_lines"))
    )


DUPLICATE_LINE_REPORT_SQL = """
select file_path, count(*)::BIGINT as rows, count(distinct line_id)::BIGINT as distinct_lines,
       (count(*) - count(distinct line_id))::BIGINT as repeated_rows
from access_lines group by file_path
"""


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: when it landed and how many hours after its day ended."""
    per_file = _lines(spark, tables_dir).groupBy("file_path").agg(
        F.max("received_at").alias("received_at"), _count().alias("lines")
    )
    day = V.date_of_path(F.col("file_path"))
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    lag = F.timestamp_diff("MICROSECOND", day_end, F.col("received_at")) / F.lit(3_600_000_000.0)
    return per_file.select(
        "file_path",
        V.source_of_path(F.col("file_path")).alias("source"),
        day.alias("log_date"),
        "received_at",
        lag.cast("double").alias("lag_hours"),
        "lines",
    )


FILE_ARRIVAL_LAG_SQL = f"""
select file_path, case when contains(file_path, '_log/') then split_part(file_path, '_log/', 1) end as source,
       {FILE_DATE_SQL} as log_date, max(received_at) as received_at,
       (epoch_us(max(received_at)) - epoch_us(({FILE_DATE_SQL} + 1)::TIMESTAMP)) / 3600000000.0 as lag_hours,
       count(*)::BIGINT as lines
from access_lines group by file_path
"""


def first_lines_sample(
    spark: SparkSession, tables_dir: str, n: int = 1_000_000, buckets: int = 4096, exact_below: int = 2_000_000
) -> DataFrame:
    """The first ``n`` lines in ingest (line_id) order, copies counted."""
    return first_rows_by_id(_lines(spark, tables_dir), "line_id", n, buckets, exact_below)


def first_rows_by_id(df: DataFrame, id_col: str, n: int, buckets: int = 4096, exact_below: int = 2_000_000) -> DataFrame:
    """The ``n`` rows with the smallest ``id_col``, where rows sharing an id
    are identical copies.

    Only ids are ever moved or ordered, at most ``exact_below`` in one task:
    one aggregate pass counts rows per equal-width id bucket, the bucket
    where the running count reaches ``n`` is found in that small histogram,
    and the search repeats inside it until it holds few enough ids to order,
    or a single one.  That gives the last id taken: rows below it are taken
    by a filter, and its copies, being identical, by repeating one of them.
    """
    ids = df.select(id_col).where(F.col(id_col).isNotNull())
    bounds = ids.agg(F.min(id_col), F.max(id_col)).first()
    low, high = bounds[0], bounds[1]
    if low is None:
        return df.limit(0)
    taken = 0
    pieces = []
    while True:
        window = ids.where((F.col(id_col) >= F.lit(low)) & (F.col(id_col) <= F.lit(high)))
        if low == high:
            pieces.append(_copies(df, id_col, low, n - taken))
            break
        width = (high - low) // buckets + 1
        hist = (
            window.groupBy(F.call_function("div", F.col(id_col) - F.lit(low), F.lit(width)).alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .orderBy("b")
            .collect()
        )
        total = sum(r["c"] for r in hist)
        if taken + total <= n:
            pieces.append(df.where((F.col(id_col) >= F.lit(low)) & (F.col(id_col) <= F.lit(high))))
            break
        running = taken
        for r in hist:
            if running + r["c"] >= n:
                cut_low = low + r["b"] * width
                cut_high = min(high, cut_low + width - 1)
                count_in = r["c"]
                break
            running += r["c"]
        if cut_low > low:
            pieces.append(df.where((F.col(id_col) >= F.lit(low)) & (F.col(id_col) < F.lit(cut_low))))
        taken = running
        low, high = cut_low, cut_high
        if count_in <= exact_below:
            inside = ids.where((F.col(id_col) >= F.lit(low)) & (F.col(id_col) <= F.lit(high)))
            first = inside.orderBy(id_col).limit(n - taken)
            last, copies = first.groupBy(id_col).agg(F.count(F.lit(1))).orderBy(F.desc(id_col)).first()
            pieces.append(df.where((F.col(id_col) >= F.lit(low)) & (F.col(id_col) < F.lit(last))))
            pieces.append(_copies(df, id_col, last, copies))
            break
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def _copies(df: DataFrame, id_col: str, value: int, times: int) -> DataFrame:
    """``times`` of the identical rows whose ``id_col`` is ``value``."""
    row = df.where(F.col(id_col) == F.lit(value)).limit(1)
    return row.select("*", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("_copy")).select(*df.columns)


FIRST_LINES_SAMPLE_SQL = """
select line_id, file_path, value, received_at from access_lines order by line_id limit 1000000
"""


def read_listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of exactly the files the manifests list, each file once, with
    source, batch and log date."""
    return read_listed(tables.log_manifests(spark, tables_dir), _lines(spark, tables_dir))


# DuckDB: manifest entries as the file paths they name.
LISTED_FILES_SQL = """
listed as (
    select regexp_extract(manifest_path, '^meta/([^/]+)_log/([^/]+)/', 1) || '_log/log_'
           || regexp_extract(manifest_path, '^meta/([^/]+)_log/([^/]+)/', 2) || '/'
           || regexp_replace(entry, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') as file_path,
           regexp_replace(entry, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') as name
    from log_manifests
)
"""

READ_LISTED_FILES_SQL = f"""
with {LISTED_FILES_SQL}
select line_id, file_path, value, split_part(file_path, '_log/', 1) as source,
       regexp_extract(file_path, '_log/log_([^/]+)/', 1) as batch, {FILE_DATE_SQL} as log_date
from access_lines where file_path in (select file_path from listed where name <> '')
"""


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file listed or present: times listed, line rows, and status
    'ok', 'missing' or 'unlisted'."""
    return reconcile(tables.log_manifests(spark, tables_dir), _lines(spark, tables_dir))


MANIFEST_RECONCILIATION_SQL = f"""
with {LISTED_FILES_SQL},
l as (select file_path, count(*) as listed_times from listed where name <> '' group by file_path),
p as (select file_path, count(*) as line_rows from access_lines group by file_path)
select coalesce(l.file_path, p.file_path) as file_path, coalesce(listed_times, 0)::INTEGER as listed_times,
       coalesce(line_rows, 0)::BIGINT as line_rows,
       case when listed_times is not null and line_rows is not null then 'ok'
            when listed_times is not null then 'missing' else 'unlisted' end as status
from l full outer join p on l.file_path = p.file_path
"""


def with_partitions(df: DataFrame) -> DataFrame:
    """source, batch and log_date of each row's daily file."""
    return files.with_file_partition(df)
