"""Small profiling, filter and enrichment operators on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift.operators import filters as R
from logsift.operators import profile as A
from logsift.operators import typed as X
from logsift.operators.combine import union_logs
from logsift.operators.enrich import enrich_user_agent, with_browser, with_device, with_os
from logsift.operators.parse import drop_redundant, label_missing

ROWS = [
    ("Chrome", "Windows", "Computer", "-", "HTTP/1.0"),
    ("Chrome", "Windows", "Server", "x", "HTTP/1.0"),
    ("Electron", "Windows", "Computer", "-", "HTTP/1.1"),
    ("Safari", "Other", "Other", None, None),
    (None, "iOS", "Phone", "-", "HTTP/1.0"),
]
SCHEMA = "browser string, os string, device string, identifier string, protocol string"


def test_counts_and_sets(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert A.row_count(df).first()["rows"] == 5
    counts = {r["browser"]: r["requests"] for r in A.value_counts(df, "browser").collect()}
    assert counts == {"Chrome": 2, "Electron": 1, "Safari": 1}
    ordered = [r["browser"] for r in A.sort_by_frequency(A.value_counts(df, "browser"), "browser").collect()]
    assert ordered == ["Chrome", "Electron", "Safari"]
    top = [(r["rank"], r["browser"]) for r in A.top_values(df, "browser", k=2).collect()]
    assert top == [(1, "Chrome"), (2, "Electron")]
    assert sorted(r[0] for r in A.distinct_values(df, "protocol").collect() if r[0]) == ["HTTP/1.0", "HTTP/1.1"]
    sets = {r["device"]: r["os_set"] for r in A.value_sets(df, "device", "os", "os_set").collect()}
    assert sets["Computer"] == ["Windows"]
    assert [r["browser"] for r in A.head(df, 2, [F.col("browser").asc_nulls_last()]).collect()] == ["Chrome", "Chrome"]


def test_filters(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert R.filter_devices(df, ()).count() == 5
    assert R.filter_devices(df, ("Server", "Other")).count() == 3
    assert R.filter_browsers(df).count() == 3
    assert R.filter_known_os(df).count() == 4
    assert R.exclude_browsers(df).count() == 4
    assert R.select_class(df, "device", "Other").count() == 1
    assert R.filter_present(df, "identifier").count() == 1


def test_filter_authenticated_and_projections(spark):
    df = spark.createDataFrame([("a@x", "-", "ua", "-"), ("-", "i", "ua", "go")], "email string, identifier string, go_agent string, protocol string")
    with_ids = X.with_user_id(df)
    assert with_ids.columns[0] == "user_id"
    assert [r["user_id"] for r in R.filter_authenticated(with_ids).collect()] == ["a"]
    assert drop_redundant(df).columns == ["email"]
    assert [tuple(r) for r in label_missing(df).collect()] == [("a@x", "No Data", "ua", "-"), ("-", "i", "ua", "go")]


def test_enrichment_columns(spark):
    agent = "Mozilla/5.0 (iPhone; CPU iPhone OS 15_1 like Mac OS X) CriOS/98.0.1.1 Mobile/15E148 Safari/604.1"
    df = spark.createDataFrame([(agent,)], "user_agent string")
    assert tuple(enrich_user_agent(df).first()) == ("Chrome iOS", "iOS", "Phone")
    assert enrich_user_agent(df, keep_raw=True).columns == ["user_agent", "browser", "os", "device"]
    one = with_device(with_os(with_browser(df))).first()
    assert (one["browser"], one["os"], one["device"]) == ("Chrome iOS", "iOS", "Phone")


def test_union_logs_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, v long")
    b = spark.createDataFrame([(1, "x")], "v long, k string")
    assert union_logs(a, b).count() == 3


def test_command_line_runs_a_report(spark, tmp_path, capsys):
    import os

    from logsift.__main__ import main

    assert main(["list"]) == 0
    assert "requests_per_browser:" in capsys.readouterr().out
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "top")
    assert main(["run", "top_browsers", tables_dir, "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_report", tables_dir]) == 2


def test_tables_as_folders(spark, tmp_path):
    from logsift.sources import tables

    df = spark.createDataFrame([("m", 1, " e ")], "manifest_path string, line_no long, entry string")
    df.write.parquet(str(tmp_path / "log_manifests"))
    assert tables.log_manifests(spark, str(tmp_path)).count() == 1
