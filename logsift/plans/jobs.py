"""The log jobs: convert, curate, user activity, load, and the whole flow.

Each job is a chain of ``DataFrame -> DataFrame`` operators with no shuffle;
the partitioned writers and sinks sit at the edges.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.functions.line import PARSED_FIELDS
from logsift.operators import filters as R
from logsift.operators import typed as X
from logsift.operators.enrich import enrich_user_agent
from logsift.functions.agent import ALLOWED_BROWSERS
from logsift.operators.lineage import staged, staging
from logsift.operators.parse import (
    FIELDS,
    drop_redundant,
    fill_empty,
    malformed_per_file,
    split_fielded,
    split_malformed,
    with_fields,
)
from logsift.operators.runs import current_rows
from logsift.sources import files, tables
from logsift.sources.jdbc import write_jdbc
from logsift.sources.manifests import listed_files, read_listed_files

CURATED_COLUMNS = (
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
)

USER_ACTIVITY_COLUMNS = (
    "line_id",
    "source",
    "batch",
    "log_date",
    "ip",
    "request",
    "url",
    "status_code",
    "bytesize",
    "referer",
    "processing_time",
    "user_id",
    "datetime",
    "browser",
    "os",
    "device",
)

SERVING_COLUMNS = (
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
    "log_date",
)


def curation_verdict(
    parsed: DataFrame,
    exclude_devices: Iterable[str] = (),
    strict: bool = False,
    fill: bool = True,
) -> DataFrame:
    """Every parsed row, curated (labels added, redundant columns dropped,
    fields typed), with ``_keep`` saying whether the curation rules keep it
    and ``_valid`` / ``_allowed`` the first two rules on their own."""
    df = fill_empty(parsed) if fill else parsed
    df = enrich_user_agent(df)
    df = df.withColumns(
        {
            "_keep": R.curation_condition(exclude_devices, strict),
            "_valid": R.valid_condition(strict),
            "_allowed": F.coalesce(F.col("browser").isin(*ALLOWED_BROWSERS), F.lit(False)),
        }
    )
    df = drop_redundant(df)
    df = X.type_request_fields(df)
    extra = [c for c in df.columns if c not in CURATED_COLUMNS and c not in PARSED_FIELDS]
    return df.select(*CURATED_COLUMNS, *extra)


def curate(
    parsed: DataFrame,
    exclude_devices: Iterable[str] = (),
    strict: bool = False,
    fill: bool = True,
) -> DataFrame:
    """Parsed requests to curated rows.

    Adds browser, os and device; keeps valid rows (a time or a known
    protocol, both with ``strict``) of allowed browsers and known OS, minus
    ``exclude_devices``; drops identifier, go_agent and protocol; types time,
    byte size and processing time.  Anonymous rows are kept.  Columns other
    than the 13 parsed fields (such as file_path) pass through at the end.
    """
    verdict = curation_verdict(parsed, exclude_devices, strict, fill)
    return verdict.where(F.col("_keep")).drop("_keep", "_valid", "_allowed")


def curate_with_partitions(parsed: DataFrame, **kwargs) -> DataFrame:
    """:func:`curate`, plus source, batch and log_date from ``file_path``."""
    return files.with_file_partition(curate(parsed, **kwargs)).drop("file_path")


def user_activity_rows(good: DataFrame) -> DataFrame:
    """Parsed well-formed lines to typed rows of signed-in users.

    ``good`` holds line_id, file_path and the 13 parsed fields.  Rows whose
    email is '-' are dropped; no validity filter applies.
    """
    df = fill_empty(good, cols=("referer", "user_agent", "go_agent"))
    df = df.where(F.col("email") != "-")
    df = enrich_user_agent(df)
    path = F.col("file_path")
    return df.select(
        "line_id",
        V.source_of_path(path).alias("source"),
        V.batch_of_path(path).alias("batch"),
        V.date_of_path(path).alias("log_date"),
        "ip",
        "request",
        "url",
        "status_code",
        V.byte_size(F.col("bytesize")).alias("bytesize"),
        "referer",
        V.processing_seconds(F.col("processing_time")).alias("processing_time"),
        V.user_id(F.col("email")).alias("user_id"),
        V.log_time(F.col("time")).alias("datetime"),
        "browser",
        "os",
        "device",
    )


def user_activity(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw lines to ``(rows, malformed)``: user-activity rows and the lines
    that did not parse, unchanged."""
    good, bad = split_malformed(lines.select("line_id", "file_path", "value"))
    return user_activity_rows(good), bad


def serving_rows(curated: DataFrame) -> DataFrame:
    """Current curated rows with their serving table, source followed by
    batch ('web01'); rows of stale runs are dropped."""
    current = current_rows(curated)
    return current.select(F.concat("source", "batch").alias("serving_table"), *SERVING_COLUMNS)


def load_serving_tables(rows: DataFrame, root: str) -> None:
    """Writes one Parquet table per serving table under ``root``, replacing
    each daily file's rows rather than appending, so a rerun or a restart
    after a stop leaves the same content.  A day that moved to another batch
    is emptied in its source's other tables."""
    day_of = lambda p: (re.sub(r"[0-9]+$", "", p[0]), p[1])

    def moved(written, held):
        days = {day_of(p) for p in written}
        return {p for p in held - written if day_of(p) in days}

    keys = ("serving_table", "log_date")
    files.overwrite_partitions(rows, root, keys, lambda: files.write_partitioned_parquet(rows, root, keys), moved)


def with_activity_table(rows: DataFrame) -> DataFrame:
    """Adds ``serving_table``: source and batch, such as ``web_01``."""
    return rows.withColumn("serving_table", F.concat_ws("_", "source", "batch"))


def store_user_activity(rows: DataFrame, root: str) -> None:
    """Writes user-activity rows to one table per source and batch (``web_01``)
    under ``root``, replacing the rows of each daily file in ``rows``."""
    files.write_partitioned_parquet(with_activity_table(rows), root, ["serving_table", "log_date"])


def user_activity_to_database(url: str, properties: dict[str, str], write=write_jdbc):
    """A writer for :func:`load_user_activity` that appends to one database
    table per source and batch (``public.web_01`` for the root ``public``)."""

    def append(rows: DataFrame, root: str) -> None:
        for source, batch in sorted(map(tuple, rows.select("source", "batch").distinct().collect())):
            part = rows.where((F.col("source") == source) & (F.col("batch") == batch))
            write(part, url, f"{root}.{source}_{batch}", properties, "append")

    return append


def split_staged(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed and malformed lines, parsed once into a staged table that both
    are read from."""
    raw = lines.select("line_id", "file_path", "value")
    return split_fielded(staged(with_fields(raw), "lines"), raw.columns)


def _quarantine(bad: DataFrame, quarantine_dir: str, days: set[tuple[str, ...]]) -> DataFrame:
    """Writes the malformed lines of ``days``, replacing those of earlier runs,
    and returns their number per file."""
    files.overwrite_partitions(
        files.with_file_partition(bad), quarantine_dir, files.DAILY, lambda: files.write_quarantine(bad, quarantine_dir), lambda *_: days
    )
    counts = malformed_per_file(bad)
    return bad.sparkSession.createDataFrame(counts.collect(), counts.schema)


def convert_to_csv(lines: DataFrame, out_dir: str, quarantine_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Writes well-formed lines as headerless 13-column CSV, one folder per
    source, batch and log date, and malformed lines to ``quarantine_dir``.

    Returns malformed counts per file.  The output folders must differ from
    the input.  With ``mode='overwrite'`` the daily files in ``lines`` are
    replaced in both outputs, also where one of them has no lines left.
    """
    raw = lines.select("line_id", "file_path", "value")
    if mode != "overwrite" and files.partition_files(raw.sparkSession, quarantine_dir, files.DAILY):
        raise FileExistsError(f"{quarantine_dir} already exists and holds malformed lines")
    with staging(with_fields(raw), "lines") as fielded:
        good, bad = split_fielded(fielded, raw.columns)
        days = files.covered(files.with_file_partition(fielded.select("file_path").distinct()))
        rows = files.with_file_partition(good).select(*PARSED_FIELDS, *files.DAILY)
        files.overwrite_partitions(rows, out_dir, files.DAILY, lambda: files.write_partitioned_csv(rows, out_dir, mode=mode), lambda *_: days, "csv")
        return _quarantine(bad, quarantine_dir, days)


FUNNEL_STAGES = ("listed", "well_formed", "valid", "allowed_browser", "curated")


def _listed_verdicts(spark: SparkSession, tables_dir: str, sources, batches) -> DataFrame:
    """Every line of the listed files of the chosen sources and batches,
    parsed once, with its curation verdict and ``_well_formed``."""
    lines = tables.access_lines(spark, tables_dir)
    listed = read_listed_files(tables.log_manifests(spark, tables_dir), lines)
    for column, wanted in (("source", sources), ("batch", batches)):
        if wanted is not None:
            listed = listed.where(F.col(column).isin(*wanted))
    fielded = with_fields(listed)
    parsed = fielded.select(
        "line_id",
        "file_path",
        "value",
        "source",
        "batch",
        "log_date",
        F.col(FIELDS).isNotNull().alias("_well_formed"),
        *[F.get(F.col(FIELDS), i).alias(n) for i, n in enumerate(PARSED_FIELDS)],
    )
    return curation_verdict(parsed)


def _stage_conditions() -> dict:
    """Whether a line survives each stage of the flow, cumulatively."""
    valid = F.col("_well_formed") & F.col("_valid")
    allowed = valid & F.col("_allowed")
    return {
        "listed": F.lit(True),
        "well_formed": F.col("_well_formed"),
        "valid": valid,
        "allowed_browser": allowed,
        "curated": F.col("_well_formed") & F.col("_keep"),
    }


def run_pipeline(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    sources: Iterable[str] | None = None,
    batches: Iterable[str] | None = None,
) -> DataFrame:
    """The scheduled flow as one Spark job: the listed raw files of the chosen
    sources and batches are parsed, curated, written as partitioned CSV,
    quarantined and loaded into serving tables.  Returns the row count of
    every stage per source and batch; all that the manifests name by default.

    The raw lines are parsed once: a single pass stages curated rows and
    malformed lines while ``observe`` counts every stage; the CSV, quarantine
    and serving outputs then read the staged Parquet, which is deleted at the
    end.  A rerun replaces the listed daily files in all three outputs.
    """
    paths = listed_files(tables.log_manifests(spark, tables_dir))
    found = paths.select(V.source_of_path(F.col("file_path")), V.batch_of_path(F.col("file_path"))).distinct().collect()
    sources = sorted({r[0] for r in found}, reverse=True) if sources is None else tuple(sources)
    batches = sorted({r[1] for r in found}) if batches is None else tuple(batches)
    verdict = _listed_verdicts(spark, tables_dir, sources, batches)
    stage_conditions = _stage_conditions()
    metrics = [
        F.count_if((F.col("source") == s) & (F.col("batch") == b) & cond).alias(f"{s}|{b}|{stage}")
        for s in sources
        for b in batches
        for stage, cond in stage_conditions.items()
    ]
    observation = Observation("pipeline_stages")
    kind = F.when(~F.col("_well_formed"), F.lit("malformed")).when(F.col("_keep"), F.lit("curated"))
    out = (
        verdict.observe(observation, *metrics)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "kind",
            *CURATED_COLUMNS,
            "line_id",
            "file_path",
            F.when(F.col("kind") == "malformed", F.col("value")).alias("value"),
            "source",
            "batch",
            "log_date",
        )
    )
    listed = files.with_file_partition(paths.distinct()).where(F.col("source").isin(*sources) & F.col("batch").isin(*batches))
    days = files.covered(listed)
    serving_days = {(source + batch, day) for source, batch, day in days}
    with staging(out, "flow", ("kind",)) as result:
        counts = observation.get
        curated = result.where(F.col("kind") == "curated").select(*CURATED_COLUMNS, *files.DAILY)
        csv_dir, serving_dir = f"{out_dir}/curated", f"{out_dir}/serving"
        files.overwrite_partitions(
            curated, csv_dir, files.DAILY, lambda: files.write_partitioned_csv(curated, csv_dir, mode="overwrite"), lambda *_: days, "csv"
        )
        _quarantine(result.where(F.col("kind") == "malformed").select("line_id", "file_path", "value"), f"{out_dir}/quarantine", days)
        loaded = curated.select(F.concat("source", "batch").alias("serving_table"), *SERVING_COLUMNS)
        keys = ("serving_table", "log_date")
        files.overwrite_partitions(loaded, serving_dir, keys, lambda: load_serving_tables(loaded, serving_dir), lambda *_: serving_days)
    rows = [
        (s, b, FUNNEL_STAGES.index(stage) + 1, stage, int(counts.get(f"{s}|{b}|{stage}", 0)))
        for s in sources
        for b in batches
        for stage in FUNNEL_STAGES
    ]
    return spark.createDataFrame(rows, "source string, batch string, stage_no int, stage string, rows bigint")


def pipeline_funnel(
    spark: SparkSession,
    tables_dir: str,
    sources: Iterable[str] | None = None,
    batches: Iterable[str] | None = None,
) -> DataFrame:
    """Rows per stage of the flow, per source and batch, in one pass:
    listed lines, well formed, valid, allowed browser, curated."""
    verdict = _listed_verdicts(spark, tables_dir, sources, batches)
    counts = verdict.groupBy("source", "batch").agg(
        *[F.count_if(cond).alias(stage) for stage, cond in _stage_conditions().items()]
    )
    return counts.unpivot(["source", "batch"], list(FUNNEL_STAGES), "stage", "rows").select(
        "source",
        "batch",
        F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STAGES]), F.col("stage")).cast("int").alias("stage_no"),
        "stage",
        "rows",
    )


def load_user_activity(lines: DataFrame, root: str, quarantine_dir: str, write=store_user_activity) -> DataFrame:
    """Parses raw lines, writes the user-activity rows to one table per source
    and batch under ``root`` and malformed lines to ``quarantine_dir``.  A rerun
    replaces the daily files in ``lines``, also where no rows are left.
    ``write(rows, root)`` may load another store, such as a database, which then
    decides itself what a rerun does.  Returns the malformed count per file."""
    raw = lines.select("line_id", "file_path", "value")
    with staging(with_fields(raw), "lines") as fielded:
        good, bad = split_fielded(fielded, raw.columns)
        days = files.covered(files.with_file_partition(fielded.select("file_path").distinct()))
        rows = user_activity_rows(good)
        if write is store_user_activity:
            tables_of_days = {(f"{source}_{batch}", day) for source, batch, day in days}
            named, keys = with_activity_table(rows), ("serving_table", "log_date")
            files.overwrite_partitions(named, root, keys, lambda: write(rows, root), lambda *_: tables_of_days)
        else:
            write(rows, root)
        return _quarantine(bad, quarantine_dir, days)


def validate_and_load(curated: DataFrame, root: str, validation: DataFrame) -> DataFrame:
    """Computes the validation report first, then loads the current rows
    into the serving tables.  Returns the report (rule, violations)."""
    report = staged(validation, "validation")
    load_serving_tables(serving_rows(curated), root)
    return report


def _inside(path: str, folder: str) -> bool:
    a, b = path.rstrip("/") + "/", folder.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def convert_files_to_csv(
    spark: SparkSession, src_paths: Iterable[str], out_dir: str, quarantine_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Raw daily log files (text, any Hadoop path) to headerless 13-column
    CSV per source, batch and date, with malformed lines quarantined.

    Refuses output folders that overlap an input path, so a conversion
    never writes over the logs it reads.  Returns malformed counts per file.
    """
    src_paths = list(src_paths)
    for target in (out_dir, quarantine_dir):
        if any(_inside(src, target) for src in src_paths):
            raise ValueError(f"output {target!r} overlaps an input path")
    raw = files.read_raw_logs(spark, src_paths)
    lines = raw.withColumn("line_id", F.monotonically_increasing_id())
    return convert_to_csv(lines, out_dir, quarantine_dir, mode)


def curate_files(spark: SparkSession, csv_root: str, out_dir: str, mode: str = "errorifexists", **rules) -> None:
    """Converted CSV (as :func:`convert_files_to_csv` writes it) to curated
    CSV per source, batch and date; ``rules`` as for :func:`curate`."""
    if _inside(csv_root, out_dir):
        raise ValueError(f"output {out_dir!r} overlaps the input path")
    files.write_partitioned_csv(curate(files.read_converted_csv(spark, csv_root), **rules), out_dir, mode=mode)


def load_curated_files(
    spark: SparkSession,
    curated_root: str,
    url: str,
    properties: dict[str, str],
    mode: str = "append",
    write=None,
) -> list[str]:
    """Loads curated CSV (as written by the curation job, partitioned by
    source, batch and log date) into one database table per source and
    batch, named like ``public.web01``.  Each table gets one scan pruned to
    its partitions and one JDBC write.  ``write(df, url, table, properties,
    mode)`` defaults to :func:`logsift.sources.jdbc.write_jdbc`.  Returns
    the table names."""
    write = write or write_jdbc
    curated = files.read_curated_csv(spark, [curated_root])
    targets = sorted((r["source"], r["batch"]) for r in curated.select("source", "batch").distinct().collect())
    names = []
    for source, batch in targets:
        part = curated.where((F.col("source") == source) & (F.col("batch") == batch)).drop("source", "batch")
        table = f"public.{source}{batch}"
        write(part, url, table, properties, mode)
        names.append(table)
    return names
