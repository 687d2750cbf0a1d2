"""Sizing and navigation reports against plain versions on made-up rows, and
forecasts against the days that followed."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.plans import capacity, navigation
from tests.conftest import data_dir


def test_requests_in_flight_over_days_and_at_equal_times(spark, tmp_path):
    rng, start = random.Random(7), dt.datetime(2025, 1, 6, 23, 0)
    spans = [(s, start + dt.timedelta(seconds=rng.choice([0, 1, 3599, 3600, rng.randint(0, 90_000)])), rng.choice(["0.000", "0.001", "1", "1.000", "2.5", "7000.25", "100000"])) for s in ("web", "admin") for _ in range(300)]
    odd = ["-", "", "1.", ".5", "1e3", None, "-1"]
    rows = [(f"{s}_log/log_01/x.txt", t.strftime("%d/%b/%Y:%H:%M:%S"), p) for s, t, p in spans]
    rows += [("web_log/log_01/x.txt", "07/Jan/2025:10:00:00", p) for p in odd] + [("web_log/log_01/x.txt", t, "1") for t in ("-", None, "2025-01-06T10:00:00", "31/Feb/2025:10:00:00")]
    table = spark.createDataFrame(rows, "file_path string, time string, processing_time string")
    missing = [c for c in ("ip", "identifier", "email", "request", "url", "protocol", "status_code", "bytesize", "referer", "user_agent", "go_agent")]
    table.select("*", *[F.lit("-").alias(c) for c in missing]).write.parquet(str(tmp_path / "parsed_requests"))
    best = {}
    for s, t, p in spans:
        if float(p) > 0:
            n = sum(o == s and u <= t < u + dt.timedelta(seconds=float(q)) for o, u, q in spans)
            best[s, t.date()] = min(best.get((s, t.date()), (0, t)), (-n, t))
    got = {(r.source, r.day): (-r.peak, r.peak_at) for r in capacity.peak_requests_in_flight(spark, str(tmp_path)).collect()}
    assert got == best


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_of_the_following_two_weeks(spark, dataset):
    first, last = dt.date(2025, 3, 3), dt.date(2025, 3, 16)
    predicted = capacity.daily_volume_forecast(spark, data_dir(dataset)).collect()
    assert len({(r.source, r.day) for r in predicted}) == len(predicted) == 28
    assert {r.day for r in predicted} == {first + dt.timedelta(i) for i in range(14)}
    volumes = capacity.daily_volumes(spark.read.parquet(f"{data_dir(dataset)}/access_lines.parquet"))
    actual = {(r.source, r.day, r.measure): r.volume for r in volumes.where(F.col("day").between(first, last)).collect()}
    for source in ("web", "admin"):
        lines, size = (sum(v for (s, _, m), v in actual.items() if (s, m) == (source, measure)) for measure in ("lines", "bytes"))
        of = [r for r in predicted if r.source == source]
        assert all(r.predicted_lines >= 0 and r.predicted_bytes >= 0 for r in of)
        if lines >= 1000:
            assert sum(abs(r.predicted_lines - actual.get((source, r.day, "lines"), 0)) for r in of) <= 0.25 * lines
            assert sum(abs(r.predicted_bytes - actual.get((source, r.day, "bytes"), 0)) for r in of) <= 0.35 * size


def test_forecast_follows_growth_and_short_histories(spark):
    day = lambda i: dt.date(2025, 3, 3) + dt.timedelta(i)
    weekend = lambda i: 0.4 if day(i).weekday() > 4 else 1
    rows = [("grows", day(i), "lines", int(1000 * weekend(i) * (1 + 0.01 * i)) * (50 if i == -20 else 1)) for i in range(-56, 0)]
    rows += [("new", day(-1), "lines", 70), ("later", day(3), "lines", 5), ("gone", day(-200), "lines", 9)]
    found = {(r.source, r.day): r.predicted for r in capacity.forecast(spark.createDataFrame(rows, "source string, day date, measure string, volume long"), day(0)).collect()}
    assert {s for s, _ in found} == {"grows", "new", "gone"}
    assert all(found["grows", day(i)] == pytest.approx(1000 * weekend(i) * (1 + 0.01 * i), rel=0.05) for i in range(14))
    assert all(found["new", day(i)] == 70 and found["gone", day(i)] == 0 for i in range(14))


def test_frequent_pairs_of_routes(spark):
    rng = random.Random(8)
    visits = [(f"u{i}", f"r{min(int(rng.expovariate(0.3)), 25)}") for i in range(300) for _ in range(rng.randint(1, 9))]
    used = defaultdict(set)
    for user, route in visits:
        used[route].add(user)
    want = Counter({(a, b): len(used[a] & used[b]) for a in used for b in used if a < b and len(used[a] & used[b]) >= 3})
    got = navigation.routes_of_same_users(spark.createDataFrame(visits, "email string, route string")).collect()
    assert {(r.route_a, r.route_b): r.users_both for r in got} == want
    assert all(r.lift == pytest.approx(r.users_both * 300 / (len(used[r.route_a]) * len(used[r.route_b]))) for r in got)
    assert navigation.routes_of_same_users(spark.createDataFrame([], "email string, route string")).count() == 0
