"""Writers and streams keep every row, also over several runs."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from logsift.operators.graph import connected_components
from logsift.plans import jobs
from logsift.plans.curated_reports import requests_per_browser
from logsift.sources import files, tables
from logsift.streaming import lines as S
from tests.conftest import data_dir

LINE = '{ip} - a@b.c [{time} +0900] GET /x HTTP/1.0 200 5 "-" "{agent}" "-" 0.100'


def _line(ip="10.0.0.1", time="06/Jan/2025:10:00:00", agent="Demo"):
    return LINE.format(ip=ip, time=time, agent=agent)


def _lines(spark, rows):
    """Made-up log lines (line_id, day, value)."""
    received = datetime.datetime(2025, 1, 8)
    data = [(i, f"web_log/log_01/access_{day}.txt", value, received) for i, day, value in rows]
    return spark.createDataFrame(data, "line_id long, file_path string, value string, received_at timestamp_ntz")


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def test_second_day_keeps_first_days_quarantine(spark):
    root, quarantine = _scratch("t"), _scratch("q")
    for i, day in enumerate(("2025-01-06", "2025-01-07")):
        jobs.load_user_activity(_lines(spark, [(i, day, "cut off"), (i + 10, day, _line())]), root, quarantine)
    assert {r.line_id for r in spark.read.parquet(quarantine).collect()} == {0, 1}


def test_csv_keeps_outer_spaces_quotes_and_backslashes(spark):
    agent = r' Demo \"agent\" '
    out = _scratch("csv")
    jobs.convert_to_csv(_lines(spark, [(1, "2025-01-06", _line(agent=agent))]), out, _scratch("q"))
    assert files.read_parsed_csv(spark, [out]).first()["user_agent"] == agent


def test_file_reloaded_under_another_batch_is_held_once(spark):
    root = _scratch("serving")
    curated = tables.curated_requests(spark, data_dir("sf0.001")).where("source = 'web' and batch = '01'")
    rows = jobs.serving_rows(curated)
    jobs.load_serving_tables(rows, root)
    jobs.load_serving_tables(rows.withColumn("serving_table", F.lit("web02")), root)
    held = spark.read.schema(rows.schema).parquet(root).groupBy("serving_table").count().collect()
    assert [tuple(r) for r in held] == [("web02", rows.count())]


def test_report_sees_a_newer_run_in_the_same_session(spark):
    root = _scratch("tables")
    curated = tables.curated_requests(spark, data_dir("sf0.001")).where("source = 'web'").limit(50)
    path = os.path.join(root, "curated_requests.parquet")
    curated.write.parquet(path)
    one_day = spark.read.parquet(path).withColumn("log_date", F.lit("2025-01-06").cast("date")).withColumn("run_id", F.lit("a"))
    root = _scratch("again")
    path = os.path.join(root, "curated_requests.parquet")
    one_day.write.parquet(path)
    assert sum(r["requests"] for r in requests_per_browser(spark, root).collect()) == 50
    newer = one_day.limit(7).withColumn("run_id", F.lit("b")).withColumn("written_at", F.lit("2030-01-01").cast(one_day.schema["written_at"].dataType))
    newer.toPandas()
    newer.write.mode("append").parquet(path)
    assert sum(r["requests"] for r in requests_per_browser(spark, root).collect()) == 7


def test_alerts_count_lines_from_any_time_and_old_files(spark):
    landing, out, checkpoint = _scratch("landing"), _scratch("out"), _scratch("checkpoint")
    batches = [
        [_line(ip="10.0.0.9", time="06/Jan/2025:10:00:01"), _line(time="06/Jan/2031:10:00:00")],
        [_line(ip="10.0.0.9", time="06/Jan/2025:10:00:02")],
    ]
    for i, values in enumerate(batches):
        folder = os.path.join(landing, str(i))
        _lines(spark, [(j, "2025-01-06", v) for j, v in enumerate(values)]).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder) if i else ():
            os.utime(os.path.join(folder, name), (1_600_000_000, 1_600_000_000))
        S.start_hostile_ip_alerts(spark, landing, out, checkpoint, threshold=2).awaitTermination()
    assert [(r.ip, r.requests) for r in S.hostile_ip_alerts(spark, out).collect()] == [("10.0.0.9", 2)]


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(1200)]
    hub = [(5000 + i, 9999) for i in range(800)]
    edges = spark.createDataFrame([*chain, *hub, (3, None), (20000, 20000)], "src long, dst long")
    for one_task in (1, 500_000):
        sizes = connected_components(edges, one_task=one_task).groupBy("component").count().collect()
        assert {tuple(r) for r in sizes} == {(0, 1201), (5000, 801), (20000, 1)}


def _held(spark, path, column="value"):
    return sorted(r[0] for r in spark.read.schema(f"{column} string").parquet(path).collect())


def test_reruns_leave_only_what_the_new_input_gives(spark):
    """A corrected, a fully broken and again a good copy of one daily file."""
    day, other = "2025-01-06", "2025-01-07"
    untouched = [(9, other, _line(ip="10.0.0.9")), (8, other, "cut 8")]
    copies = [[(1, day, _line(ip="10.0.0.1")), (2, day, "cut 2")], [(1, day, _line(ip="10.0.0.3"))], [(1, day, "cut 1"), (2, day, "cut 2")], [(1, day, _line(ip="10.0.0.4"))]]
    csv, aside, activity, rejected = (_scratch(n) for n in ("csv", "q", "t", "q"))
    for i, copy in enumerate(copies):
        lines = _lines(spark, copy + (untouched if i == 0 else []))
        counts = jobs.convert_to_csv(lines, csv, aside, mode="overwrite")
        jobs.load_user_activity(lines, activity, rejected)
        broken = [v for _, _, v in copy if v.startswith("cut")]
        addresses = sorted(["10.0.0.9", *(v.split(" ")[0] for _, _, v in copy if v not in broken)])
        assert sum(r.malformed for r in counts.collect()) == len(broken) + (i == 0)
        assert sorted(r.ip for r in files.read_converted_csv(spark, csv).select("ip").collect()) == addresses
        assert _held(spark, activity, "ip") == addresses
        assert _held(spark, aside) == _held(spark, rejected) == sorted([*broken, "cut 8"])
    assert not [n for n in os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")) if n.startswith("lines-")]


def test_flow_forgets_files_taken_off_the_list_and_empties_broken_days(spark):
    root, out = _scratch("tables"), _scratch("flow")
    days = ["2025-01-06", "2025-01-07"]
    browser = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36"

    def run(listed, values):
        tables_dir = tempfile.mkdtemp(prefix="run-")
        _lines(spark, [(i, day, v) for i, (day, v) in enumerate(zip(days, values, strict=True))]).write.parquet(f"{tables_dir}/access_lines")
        entries = [("meta/web_log/01/web_filename.txt", i, f"access_{day}.txt") for i, day in enumerate(listed)]
        spark.createDataFrame(entries, "manifest_path string, line_no long, entry string").write.parquet(f"{tables_dir}/log_manifests")
        jobs.run_pipeline(spark, tables_dir, out)
        curated = spark.read.schema(files.CURATED_SCHEMA).csv(f"{out}/curated", escape='"')
        assert _held(spark, f"{out}/serving", "ip") == sorted(r.ip for r in curated.collect())
        return _held(spark, f"{out}/serving", "ip"), _held(spark, f"{out}/quarantine")

    first, second = _line(ip="10.0.0.1", agent=browser), _line(ip="10.0.0.2", agent=browser)
    assert run(days, [first, second]) == (["10.0.0.1", "10.0.0.2"], [])
    # The second file is no longer listed: it keeps what was loaded before, and is not loaded again.
    assert run(days[:1], [_line(ip="10.0.0.3", agent=browser), "not read"]) == (["10.0.0.2", "10.0.0.3"], [])
    assert run(days[:1], ["cut off", "not read"]) == (["10.0.0.2"], ["cut off"])
    assert run(days, [first, second]) == (["10.0.0.1", "10.0.0.2"], [])
