"""Typing of single values: times, sizes, durations, routes and hosts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logsift.functions import values as V


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_log_time(spark):
    got = _one(
        spark,
        V.log_time,
        ["06/Jan/2025:10:00:00", "30/Feb/2025:10:00:00", "6/Jan/2025:10:00:00", "06/jan/2025:10:00:00",
         "06/Jan/2025:24:00:00", "06/Jan/2025:10:00:60", "2025-01-06T10:00:00", "-", None, "06/Jan/2025:10:00:00\n"],
    )
    assert got == [dt.datetime(2025, 1, 6, 10)] + [None] * 9


def test_byte_size(spark):
    got = _one(spark, V.byte_size, ["-", "12", "12.0", " 12", "+12", "3000000000", "99999999999999999999", None, ""])
    assert got == [0, 12, None, None, None, 3000000000, None, None, None]


def test_processing_seconds(spark):
    assert _one(spark, V.processing_seconds, ["0.250", "-", "1", "x", None, "-0.5"]) == [0.25, None, 1.0, None, None, None]


def test_user_id(spark):
    got = _one(spark, V.user_id, ["Ab.Cd@x.example", "n+ops@x", "@x", "-", "bare", None])
    assert got == ["Ab.Cd", "n+ops", "", "-", "bare", None]


def test_route(spark):
    got = _one(
        spark,
        V.route,
        ["/api/v2/orders/17?x=1", "/a/12b/3", "/12", "12/x", "/A/007/", None, "/x?y=/1"],
    )
    assert got == ["/api/v2/orders/:id", "/a/12b/:id", "/:id", ":id/x", "/A/:id/", None, "/x"]


def test_referer_host_and_path(spark):
    got = _one(spark, V.referer_host, ["https://Portal.Example.COM/a?b", "-", "x://h?q#f", "https://ÉX.example"])
    assert got == ["portal.example.com", None, "h", "Éx.example"]
    assert _one(spark, V.referer_path, ["https://h.example/a/1?x", "https://h.example", "-"]) == ["/a/1?x", "/", None]


def test_week_start_and_floor_time(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 12), dt.datetime(2025, 3, 9, 2, 37, 59))], "d date, t timestamp_ntz")
    row = df.select(V.week_start(F.col("d")), V.floor_time(F.col("t"), 300), V.floor_time(F.col("t"), 3600)).first()
    assert row[0] == dt.date(2025, 1, 6)
    assert row[1] == dt.datetime(2025, 3, 9, 2, 35) and row[2] == dt.datetime(2025, 3, 9, 2)


def test_file_path_parts(spark):
    df = spark.createDataFrame([("web_log/log_02/access_2025-02-17.txt",), ("odd",)], "p string")
    rows = df.select(V.source_of_path(F.col("p")), V.batch_of_path(F.col("p")), V.date_of_path(F.col("p"))).collect()
    assert tuple(rows[0]) == ("web", "02", dt.date(2025, 2, 17))
    assert tuple(rows[1]) == (None, None, None)


def test_time_helpers_edge_cases(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 5), dt.datetime(1969, 12, 31, 23, 59, 30), "web_log/log_02/access_2025-02-30.txt")],
        "d date, t timestamp_ntz, p string",
    )
    row = df.select(
        V.week_start(F.col("d")),
        V.floor_time(F.col("t"), 60),
        V.floor_time(F.col("t"), 3600),
        V.epoch_micros(F.col("t")),
        V.date_of_path(F.col("p")),
    ).first()
    assert row[0] == dt.date(2024, 12, 30)
    assert row[1] == dt.datetime(1969, 12, 31, 23, 59) and row[2] == dt.datetime(1969, 12, 31, 23)
    assert row[3] == -30_000_000 and row[4] is None
