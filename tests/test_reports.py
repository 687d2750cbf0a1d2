"""Laws of the reports that have no reference SQL, on the stored tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsift.plans import curated_reports as C
from logsift.plans import route_reports as RT
from logsift.plans import graphs
from logsift.plans import parsed_reports as P
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def test_approx_quantiles_within_one_percent_of_exact(spark, tables_dir):
    exact = {r["route"]: r for r in RT.latency_percentiles_per_route(spark, tables_dir).collect()}
    approx = {r["route"]: r for r in RT.approx_latency_quantiles(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    for route, e in exact.items():
        a = approx[route]
        assert a["timed_requests"] == e["timed_requests"]
        for p in ("p50", "p95", "p99"):
            assert abs(a[p] - e[p]) <= 0.0101 * abs(e[p]) + 1e-12


def test_sample_sizes_per_file(spark, tables_dir):
    sample = C.sample_requests_per_day(spark, tables_dir)
    got = Counter((r["source"], r["log_date"]) for r in sample.select("source", "log_date").collect())
    sizes = {(r["source"], r["log_date"]): r["requests"] for r in C.bot_traffic_share(spark, tables_dir).collect()}
    assert got == {k: min(100, n) for k, n in sizes.items()}


def test_heavy_hitters_threshold(spark, tables_dir):
    counts = RT.route_counts(spark, tables_dir).groupBy("route").agg(F.sum("requests").alias("n")).collect()
    total = sum(r["n"] for r in counts)
    want = {r["route"]: r["n"] for r in counts if r["n"] * 100 >= total}
    got = {r["route"]: r["requests_estimate"] for r in RT.heavy_hitter_routes(spark, tables_dir).collect()}
    assert got == want


def test_page_rank_sums_to_one(spark, tables_dir):
    ranks = [r["rank_score"] for r in graphs.page_rank_by_referer(spark, tables_dir).collect()]
    assert ranks and abs(sum(ranks) - 1) < 1e-9 and min(ranks) > 0


def test_groups_cover_every_signed_in_user(spark, tables_dir):
    groups = graphs.shared_ip_user_groups(spark, tables_dir).collect()
    users = P.user_agent_diversity(spark, tables_dir).count()
    assert len(groups) == users
    sizes = Counter(r["group_id"] for r in groups)
    assert all(sizes[r["group_id"]] == r["group_size"] for r in groups)
    assert all(r["group_id"] <= r["email"] for r in groups)


def test_notebook_funnel_never_rises(spark, tables_dir):
    rows = [r["rows"] for r in P.notebook_filter_funnel(spark, tables_dir).orderBy("stage_no").collect()]
    assert rows == sorted(rows, reverse=True) and len(rows) == 4


def test_bytes_removed_total_row(spark, tables_dir):
    rows = P.bytes_removed_by_rules(spark, tables_dir).collect()
    total = [r for r in rows if r["level"] == 1]
    weeks = [r for r in rows if r["level"] == 0]
    assert len(total) == 1 and total[0]["rows"] == sum(r["rows"] for r in weeks)
    assert total[0]["removed_rows"] == sum(r["removed_rows"] for r in weeks)


def test_agent_labels_per_distinct_agent(spark, tables_dir):
    agents = P.classify_user_agents(spark, tables_dir)
    assert agents.count() == agents.select("user_agent").distinct().count()
    other = P.agents_of_device_other(spark, tables_dir).collect()
    assert all(r["requests"] > 0 for r in other)


def test_rule_breakdown_adds_up(spark, tables_dir):
    rows = P.rule_removal_breakdown(spark, tables_dir).collect()
    totals = {r["level"]: r for r in P.bytes_removed_by_rules(spark, tables_dir).collect() if r["level"] == 1}[1]
    assert sum(r["rows"] for r in rows) == totals["rows"]
    assert sum(r["rows"] for r in rows if r["rule"] != "kept") == totals["removed_rows"]
    assert sum(r["text_bytes"] for r in rows if r["rule"] != "kept") == totals["removed_text_bytes"]


def test_label_drift_shares(spark, tables_dir):
    rows = P.agent_label_drift(spark, tables_dir).collect()
    assert all(0 <= r["disagreement"] <= 1 for r in rows)
    assert all(r["disagreeing_requests"] <= r["reviewed_requests"] for r in rows)
