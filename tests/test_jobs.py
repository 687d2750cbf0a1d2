"""Jobs, sources and sinks: round trips through fresh folders, reruns,
the curation rules, the device model and the shape of the physical plans.

Log lines, agents and addresses here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logsift.functions.line import PARSED_FIELDS
from logsift.operators.parse import fill_empty, parse_lines
from logsift.plans import job_queries, jobs
from logsift.sources import files, manifests, tables
from tests.conftest import data_dir

LINES = [
    '192.0.2.1 - a.b@example.com [05/Feb/2024:09:00:01 +0900] GET /api/x?p=1 HTTP/1.0 200 512 '
    '"https://portal.example.com/" "Mozilla/5.0 (Windows NT 10.0) Chrome/98.0.1.1 Safari/537.36" "GO-PC" 0.250',
    '192.0.2.2 - - [05/Feb/2024:09:00:02 +0900] GET /login HTTP/1.0 200 900 "-" "Zabbix" "-" 0.010',
    '- - c@example.com [05/Feb/2024:09:00:03 +0900] GET / HTTP/1.1 302 - "" '
    '"Mozilla/5.0 (Windows NT 10.0; DemoBot/1.0) Chrome/80.0.1.1 Safari/537.36" "" -',
    '192.0.2.4 - d [- +0900] GET /a HTTP/1.0 200 3000000000 "-" "Mozilla/5.0 (X11; Linux x86_64; rv:95.0) Firefox/95.0" "-" 9.000',
    '192.0.2.5 - e [- +0900] - - - 400 - "-" "Mozilla/5.0 (X11; Linux x86_64; rv:95.0) Firefox/95.0" "-" -',
    '192.0.2.6 - f@x [05/Feb/2024:09:00:06 +0900] GET / HTTP/1.0 200 1 "-" "Demo \\"x\\", y" "-" 0.001',
    "192.0.2.9 - - [05/Feb/2024:09:00:08 +0900] GET /cut",
]
FILE = "web_log/log_02/access_2024-02-05.txt"


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, FILE, v) for i, v in enumerate(LINES)], "line_id long, file_path string, value string")


def _scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_user_activity_rows(lines):
    rows, bad = jobs.user_activity(lines)
    got = {r["line_id"]: r for r in rows.collect()}
    assert sorted(got) == [0, 2, 3, 4, 5]
    assert [r["line_id"] for r in bad.collect()] == [6]
    assert got[0]["user_id"] == "a.b" and got[0]["datetime"] == dt.datetime(2024, 2, 5, 9, 0, 1)
    assert got[2]["referer"] == "-" and got[2]["bytesize"] == 0 and got[2]["processing_time"] is None
    assert got[2]["device"] == "Server" and got[3]["bytesize"] == 3000000000 and got[3]["datetime"] is None
    assert (got[0]["source"], got[0]["batch"], got[0]["log_date"]) == ("web", "02", dt.date(2024, 2, 5))
    assert rows.columns == list(jobs.USER_ACTIVITY_COLUMNS)


def test_curate_rules(lines):
    parsed = parse_lines(lines).drop("line_id")
    kept = {r["ip"] for r in jobs.curate(parsed).collect()}
    assert kept == {"192.0.2.1", "-", "192.0.2.4"}
    strict = {r["ip"] for r in jobs.curate(parsed, strict=True, exclude_devices=("Server", "Other")).collect()}
    assert strict == {"192.0.2.1"}
    assert jobs.curate(parsed).columns[:12] == list(jobs.CURATED_COLUMNS)


def test_fill_empty_is_idempotent(spark):
    df = spark.createDataFrame([("", None, " ", "-")], "a string, b string, c string, d string")
    once = fill_empty(df, ["a", "b", "c", "d"])
    assert tuple(once.first()) == ("-", "-", " ", "-")
    assert once.collect() == fill_empty(once, ["a", "b", "c", "d"]).collect()


def test_convert_to_csv_round_trip_and_quarantine(spark, lines):
    root = _scratch()
    out, quarantine = os.path.join(root, "csv"), os.path.join(root, "quarantine")
    counts = jobs.convert_to_csv(lines, out, quarantine)
    assert [tuple(r) for r in counts.collect()] == [(FILE, 1)]
    folder = os.path.join(out, "source=web", "batch=02", "log_date=2024-02-05")
    assert glob.glob(os.path.join(folder, "part-*"))
    back = files.read_parsed_csv(spark, [folder])
    want = parse_lines(lines).select(*PARSED_FIELDS)
    def norm(rows):
        return sorted(tuple(x if x != "" else None for x in r) for r in rows)

    assert norm(back.collect()) == norm(want.collect())
    assert spark.read.parquet(quarantine).select("line_id").collect()[0][0] == 6
    with pytest.raises(Exception):
        jobs.convert_to_csv(lines, out, quarantine)
    jobs.convert_to_csv(lines, out, quarantine, mode="overwrite")
    assert files.read_parsed_csv(spark, [folder]).count() == want.count()


def test_space_delimited_reader_agrees_with_parser(spark, lines):
    root = _scratch()
    path = os.path.join(root, "access.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(v for v in LINES if "\\" not in v))
    got = files.read_space_delimited(spark, [path])
    want = fill_empty(parse_lines(lines.where(~F.col("value").contains("\\"))).select(*PARSED_FIELDS))
    assert sorted(map(tuple, fill_empty(got).collect())) == sorted(map(tuple, want.collect()))
    raw = files.read_raw_logs(spark, [path])
    assert raw.count() == len([v for v in LINES if "\\" not in v])


def test_serving_tables_rerun_leaves_same_content(spark):
    rows = job_queries.load_curated_tables(spark, data_dir("odd"))
    root = _scratch()
    jobs.load_serving_tables(rows, root)
    first = sorted(map(tuple, spark.read.parquet(root).collect()), key=str)
    jobs.load_serving_tables(rows, root)
    again = sorted(map(tuple, spark.read.parquet(root).collect()), key=str)
    assert first == again and len(first) == rows.count()


def test_manifest_entries_are_trimmed(spark):
    df = spark.createDataFrame(
        [("meta/web_log/01/web_filename.txt", 1, " access_2025-01-06.txt \t\r"), ("meta/web_log/01/web_filename.txt", 2, "  "),
         ("meta/admin_log/02/admin_filename.txt", 1, "access_2025-02-03.txt")],
        "manifest_path string, line_no long, entry string",
    )
    got = sorted(r[0] for r in manifests.listed_files(df).collect())
    assert got == ["admin_log/log_02/access_2025-02-03.txt", "web_log/log_01/access_2025-01-06.txt"]


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_no_shuffle_in_jobs(spark, lines):
    tables_dir = data_dir("sf0.001")
    for df in (job_queries.curate_parsed_logs(spark, tables_dir), job_queries.user_activity_load(spark, tables_dir)):
        plan = _physical(df)
        # A one-row-group scan is spread round-robin over the cores; no key is shuffled.
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns(spark):
    from logsift.plans import curated_reports

    plan = _physical(curated_reports.requests_per_browser(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<browser:string,source:string,log_date:date,run_id:string>" in plan


def test_curated_csv_round_trip(spark):
    curated = job_queries.curate_parsed_logs(spark, data_dir("odd"))
    root = os.path.join(_scratch(), "curated")
    files.write_partitioned_csv(curated, root)
    back = files.read_curated_csv(spark, [root])
    cols = list(jobs.CURATED_COLUMNS)

    def norm(rows):
        return sorted((tuple(x if x != "" else None for x in r) for r in rows), key=str)

    assert norm(back.select(*cols).collect()) == norm(curated.select(*cols).collect())
    assert set(back.columns) >= {"source", "batch", "log_date"}
    inferred = files.read_csv_inferred(spark, [root])
    assert inferred.columns[:3] == ["_c0", "_c1", "_c2"] and inferred.count() == curated.count()


def test_user_activity_load_writes_tables_and_quarantine(spark, lines):
    root, quarantine = _scratch(), _scratch()
    counts = jobs.load_user_activity(lines, os.path.join(root, "t"), os.path.join(quarantine, "q"))
    assert [tuple(r) for r in counts.collect()] == [(FILE, 1)]
    assert os.path.isdir(os.path.join(root, "t", "serving_table=web_02"))
    assert spark.read.parquet(os.path.join(root, "t")).count() == 5


def test_whole_flow_counts_match_outputs(spark):
    tables_dir = data_dir("odd")
    out = _scratch()
    funnel = {(r["source"], r["batch"], r["stage"]): r["rows"] for r in jobs.run_pipeline(spark, tables_dir, out).collect()}
    curated = spark.read.schema(files.CURATED_SCHEMA).csv(os.path.join(out, "curated"), escape='"')
    assert curated.count() == sum(v for (s, b, st), v in funnel.items() if st == "curated")
    assert spark.read.parquet(os.path.join(out, "serving")).count() == curated.count()
    stages = ["listed", "well_formed", "valid", "allowed_browser", "curated"]
    for s, b in {(s, b) for s, b, _ in funnel}:
        counts = [funnel[(s, b, st)] for st in stages]
        assert counts == sorted(counts, reverse=True)


def test_validate_then_load(spark):
    from logsift.plans import curated_reports
    from logsift.sources import tables

    tables_dir = data_dir("odd")
    root = _scratch()
    report = jobs.validate_and_load(
        tables.curated_requests(spark, tables_dir), root, curated_reports.validate_curated_partitions(spark, tables_dir)
    )
    assert sorted(r["rule"] for r in report.collect()) == ["batch", "device", "source"]
    assert spark.read.parquet(root).count() == job_queries.load_curated_tables(spark, tables_dir).count()


def test_convert_files_never_writes_over_input(spark):
    root = _scratch()
    src_dir = os.path.join(root, "web_log", "log_02")
    os.makedirs(src_dir)
    path = os.path.join(src_dir, "access_2024-02-05.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(LINES))
    with pytest.raises(ValueError):
        jobs.convert_files_to_csv(spark, [path], os.path.join(root, "web_log"), os.path.join(root, "q"))
    counts = jobs.convert_files_to_csv(spark, [path], os.path.join(root, "csv"), os.path.join(root, "q"))
    assert [r["malformed"] for r in counts.collect()] == [1]
    folder = glob.glob(os.path.join(root, "csv", "source=web", "batch=02", "log_date=2024-02-05"))
    assert folder and files.read_parsed_csv(spark, folder).count() == len(LINES) - 1


def test_convert_command_replaces_only_when_asked(spark, capsys, monkeypatch):
    from logsift.__main__ import main

    root = _scratch()
    src_dir = os.path.join(root, "web_log", "log_02")
    os.makedirs(src_dir)
    with open(os.path.join(src_dir, "access_2024-02-05.txt"), "w") as fh:
        fh.write("\n".join(LINES))
    out = os.path.join(root, "csv")
    command = ["convert", src_dir, "--out", out, "--quarantine", os.path.join(root, "q")]
    assert main(command) == 0
    assert capsys.readouterr().out.strip().endswith("\t1")
    with pytest.raises(Exception, match="(?i)exists"):
        main(command)
    assert main([*command, "--replace"]) == 0
    folder = os.path.join(out, "source=web", "batch=02", "log_date=2024-02-05")
    assert files.read_parsed_csv(spark, [folder]).count() == len(LINES) - 1

    curated, loaded = os.path.join(root, "curated"), []
    assert main(["curate", out, "--out", curated]) == 0
    want = jobs.curate(files.read_parsed_csv(spark, [folder])).collect()
    got = files.read_curated_csv(spark, [curated])
    assert want and sorted(map(str, got.select(*jobs.CURATED_COLUMNS).collect())) == sorted(map(str, want))
    write = lambda df, url, table, properties, mode: loaded.append((table, df.count(), url, mode))
    monkeypatch.setattr(jobs, "write_jdbc", write)
    assert main(["load", curated, "--url", "jdbc:x", "--user", "u"]) == 0
    assert loaded == [("public.web02", len(want), "jdbc:x", "append")]


def test_user_activity_goes_to_one_database_table_per_source_and_batch(spark):
    lines, loaded = tables.access_lines(spark, data_dir("odd")), {}
    write = lambda df, url, table, properties, mode: loaded.update({table: df.count()})
    jobs.load_user_activity(lines, "public", _scratch(), jobs.user_activity_to_database("jdbc:x", {}, write))
    rows, _ = jobs.user_activity(lines)
    assert loaded == {f"public.{r.source}_{r.batch}": r["count"] for r in rows.groupBy("source", "batch").count().collect()}


def test_whole_flow_observed_counts_equal_the_funnel_query(spark):
    tables_dir = data_dir("sf0.001")
    observed = sorted(tuple(r) for r in jobs.run_pipeline(spark, tables_dir, _scratch()).collect())
    standalone = sorted(tuple(r) for r in job_queries.raw_logs_to_serving(spark, tables_dir).collect())
    present = {(s, b) for s, b, *_ in standalone}
    assert [r for r in observed if (r[0], r[1]) in present] == standalone


def test_agent_rules_run_once_under_filters(spark, lines):
    parsed = parse_lines(lines).drop("line_id")
    plan = jobs.curate(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Electron/") == 1
    assert plan.count("regexp_replace") == 1


def test_load_curated_files_one_table_per_source_and_batch(spark):
    curated = job_queries.curate_parsed_logs(spark, data_dir("odd"))
    root = os.path.join(_scratch(), "curated")
    files.write_partitioned_csv(curated, root)
    sink = _scratch()
    written = {}

    def write(df, url, table, properties, mode):
        # A Parquet folder per table stands in for the database in this test.
        df.write.mode(mode).parquet(os.path.join(sink, table))
        written[table] = df.count()

    names = jobs.load_curated_files(spark, root, "jdbc:none", {}, write=write)
    want = {f"public.{r['source']}{r['batch']}": r["n"] for r in curated.groupBy("source", "batch").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert written == want and names == sorted(want)


def test_read_manifest_files(spark):
    root = _scratch()
    os.makedirs(os.path.join(root, "meta", "web_log", "02"))
    os.makedirs(os.path.join(root, "web_log", "log_02"))
    with open(os.path.join(root, "meta", "web_log", "02", "web_filename.txt"), "w") as fh:
        fh.write(" access_2024-02-05.txt\t\n\naccess_2024-02-06.txt\r\naccess_2024-02-05.txt\n")
    with open(os.path.join(root, "web_log", "log_02", "access_2024-02-05.txt"), "w") as fh:
        fh.write("\n".join(LINES[:3]))
    with open(os.path.join(root, "web_log", "log_02", "access_2024-02-07.txt"), "w") as fh:
        fh.write("unlisted")
    got = manifests.read_manifest_files(spark, root, sources=("web",), batches=("02",)).collect()
    assert len(got) == 3
    assert {(r["source"], r["batch"], r["log_date"]) for r in got} == {("web", "02", dt.date(2024, 2, 5))}


def test_quarantine_writers_round_trip(spark):
    from logsift.plans import line_reports, parsed_reports

    tables_dir = data_dir("odd")
    root = _scratch()
    rejects = parsed_reports.quarantine_typing_rejects(spark, tables_dir, os.path.join(root, "rejects"))
    back = spark.read.parquet(os.path.join(root, "rejects"))
    assert back.count() == rejects.count() > 0
    assert all(r["reasons"] == sorted(r["reasons"]) and r["reasons"] for r in back.collect())
    report = line_reports.quarantine_bad_lines(spark, tables_dir, os.path.join(root, "bad"))
    bad = spark.read.parquet(os.path.join(root, "bad"))
    assert bad.count() == sum(r["malformed"] for r in report.collect())
    assert set(bad.columns) >= {"line_id", "file_path", "value", "source"}
