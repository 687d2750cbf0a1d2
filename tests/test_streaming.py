"""Streams over landed lines; every line here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from logsift.streaming import lines as S

FILE = "web_log/log_01/access_2025-01-06.txt"
AGENT = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/123.0.0.0 Safari/537.36"


def line(email: str, time: str = "00:07:47") -> str:
    return f'10.0.0.1 - {email} [06/Jan/2025:{time} +0900] GET /a HTTP/1.0 200 588 "-" "{AGENT}" "-" 0.145'


def land(spark, folder: str, values: list[str]) -> None:
    rows = [(i, FILE, v, dt.datetime(2025, 1, 7)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, S.LINE_SCHEMA).write.mode("append").parquet(folder)


@pytest.fixture
def uncached(spark, monkeypatch):
    """Fails a stream that holds a whole batch in the cache."""

    def persist(self, *args):
        raise AssertionError("a batch was cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)


def test_curation_parses_a_batch_without_caching_it(spark, tmp_path, uncached):
    landing, out, quarantine, progress = (str(tmp_path / n) for n in ("landing", "out", "quarantine", "progress"))
    land(spark, landing, [line("a@x"), "cut off", line("-"), ""])
    S.start_curation(spark, landing, out, quarantine, progress).awaitTermination()
    assert sorted(r["email"] for r in S.curated(spark, out).collect()) == ["-", "a@x"]
    bad = spark.read.parquet(quarantine).select("line_id", "file_path", "value").collect()
    assert sorted(map(tuple, bad)) == [(1, FILE, "cut off"), (3, FILE, "")]


def test_user_activity_parses_a_batch_without_caching_it(spark, tmp_path, uncached):
    landing, out, quarantine, progress = (str(tmp_path / n) for n in ("landing", "out", "quarantine", "progress"))
    land(spark, landing, [line("a@x"), "cut off", line("-"), line("b@x")])
    S.start_user_activity(spark, landing, out, quarantine, progress).awaitTermination()
    assert sorted(r["line_id"] for r in S.user_activity(spark, out).collect()) == [0, 3]
    bad = spark.read.parquet(quarantine).select("line_id", "file_path", "value").collect()
    assert list(map(tuple, bad)) == [(1, FILE, "cut off")]


def test_session_pieces_are_shuffled_once_to_chain_them(spark, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    land(spark, landing, [line("a@x", "00:10:00"), line("a@x", "01:20:00"), line("b@x", "00:10:00")])
    S.start_session_pieces(spark, landing, out, progress).awaitTermination()
    # Lands later and closes the gap between the first two pieces of a@x.
    land(spark, landing, [line("a@x", "00:40:00"), line("a@x", "01:00:00")])
    S.start_session_pieces(spark, landing, out, progress).awaitTermination()
    found = S.sessions(spark, out)
    day = dt.datetime(2025, 1, 6)
    assert sorted(map(tuple, found.collect())) == [
        ("a@x", day.replace(minute=10), day.replace(hour=1, minute=20), 4),
        ("b@x", day.replace(minute=10), day.replace(minute=10), 1),
    ]
    plan = S.sessions(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
