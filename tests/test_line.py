"""The line grammar: which lines parse, and into which fields.

All log lines here are made up for the test; addresses and hosts come from
documentation ranges and example domains.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.functions.line import PARSED_FIELDS
from logsift.operators.parse import split_malformed

GOOD = [
    (
        '192.0.2.1 - a.b@example.com [05/Feb/2024:09:00:01 +0900] GET /api/x?p=1&q=2 HTTP/1.0 200 512 '
        '"https://portal.example.com/" "Demo/1.0 (a, b)" "GO-PC" 0.250',
        {"ip": "192.0.2.1", "email": "a.b@example.com", "time": "05/Feb/2024:09:00:01", "url": "/api/x?p=1&q=2",
         "referer": "https://portal.example.com/", "user_agent": "Demo/1.0 (a, b)", "processing_time": "0.250"},
    ),
    (
        '- - - [05/Feb/2024:09:00:03 +0900] GET / HTTP/1.1 302 - "-" "Demo/1.0" "-" -',
        {"ip": "-", "bytesize": "-", "processing_time": "-", "protocol": "HTTP/1.1"},
    ),
    (
        '192.0.2.3 - c [05/Feb/2024:09:00:04 +0900] GET / HTTP/1.0 200 1 "" "" "" 0.001',
        {"referer": "", "user_agent": "", "go_agent": ""},
    ),
    (
        '192.0.2.4 - - [05/Feb/2024:09:00:05 +0900] GET /a?x[]=1 HTTP/1.0 200 1 "-" "Demo/1.0 [app]" "-" 0.001',
        {"url": "/a?x[]=1", "user_agent": "Demo/1.0 [app]"},
    ),
    (
        '192.0.2.5 - - [05/Feb/2024:09:00:06 +0900] GET / HTTP/1.0 200 1 "-" "Demo \\"x\\"" "-" 0.001',
        {"user_agent": 'Demo \\"x\\"'},
    ),
    (
        '192.0.2.8 - - [- +0900] - - - 400 - "-" "-" "-" -',
        {"time": "-", "request": "-", "protocol": "-"},
    ),
    (
        # A control character that the fast path uses as its separator.
        '192.0.2.9 - - [05/Feb/2024:09:00:06 +0900] GET / HTTP/1.0 200 1 "-" "Demo\u0001x" "-" 0.001',
        {"user_agent": "Demo\u0001x"},
    ),
]

BAD = [
    "192.0.2.9 - - [05/Feb/2024:09:00:08 +0900] GET /cut",
    '192.0.2.10 - - [05/Feb/2024:09:00:09 +0900] GET /a b HTTP/1.0 200 1 "-" "-" "-" 0.001',
    '192.0.2.11 - - [05/Feb/2024:09:00:09 +0900] GET / HTTP/1.0 200 1 "-" "bad " quote" "-" 0.001',
    '192.0.2.12  - - [05/Feb/2024:09:00:09 +0900] GET / HTTP/1.0 200 1 "-" "-" "-" 0.001',
    '192.0.2.13 - - [05/Feb/2024:09:00:09 +0900] GET / HTTP/1.0 200 1 "-" "-" "-" 0.001 ',
    '192.0.2.14 - - [05/Feb/2024:09:00:09 +0900] GET / HTTP/1.0 200 1 "-" "-" "-"',
    '192.0.2.15 - - [05/Feb/2024:09:00:09 +0900] GET / HTTP/1.0 200 1 "-" "tail\\" "-" 0.001',
    "",
    "java.lang.IllegalStateException: stray error text",
]


def test_good_and_bad_lines_split(spark):
    rows = [(i, "f", v) for i, (v, _) in enumerate(GOOD)] + [(100 + i, "f", v) for i, v in enumerate(BAD)]
    df = spark.createDataFrame(rows, "line_id long, file_path string, value string")
    good, bad = split_malformed(df)
    got = {r["line_id"]: r for r in good.collect()}
    assert sorted(got) == list(range(len(GOOD)))
    assert sorted(r["line_id"] for r in bad.collect()) == [100 + i for i in range(len(BAD))]
    for i, (_, expected) in enumerate(GOOD):
        for k, v in expected.items():
            assert got[i][k] == v, (i, k)
    assert good.columns == ["line_id", "file_path", *PARSED_FIELDS]


def test_null_line_is_malformed(spark):
    df = spark.createDataFrame([(1, "f", None)], "line_id long, file_path string, value string")
    good, bad = split_malformed(df)
    assert good.count() == 0 and bad.count() == 1


@pytest.mark.parametrize("n", [50, 5000])
def test_long_quoted_fields_parse(spark, n):
    agent = "Mozilla/5.0 " + " ".join(f"Ext{i}/1.{i}" for i in range(n))
    line = f'192.0.2.1 - - [05/Feb/2024:09:00:01 +0900] GET / HTTP/1.0 200 1 "-" "{agent}" "-" 0.1'
    df = spark.createDataFrame([(1, "f", line)], "line_id long, file_path string, value string")
    good, _ = split_malformed(df)
    assert good.select("user_agent").first()[0] == agent


def test_regex_runs_once_in_the_plan(spark):
    df = spark.createDataFrame([(1, "f", GOOD[0][0])], "line_id long, file_path string, value string")
    good, _ = split_malformed(df)
    filtered = good.where((F.col("ip") != "x") & (F.col("email") != "y") & (F.col("time") != "z"))
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
