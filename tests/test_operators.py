"""Operators against brute-force versions on small rows built here,
including odd rows (NULLs, ties, repeats, one very large group)."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from logsift.operators.graph import connected_components, pagerank
from logsift.operators.profile import filter_funnel, present_counts, profile
from logsift.operators.quantiles import approx_percentiles, exact_percentiles
from logsift.operators.runs import current_rows
from logsift.operators.sample import stratified_sample
from logsift.operators.sessions import sessionize
from logsift.operators.topk import top_k_per_group

T0 = dt.datetime(2025, 1, 6, 10, 0, 0)


def _events(seed=3, n=3000):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 30)}"
        t = T0 + dt.timedelta(seconds=rnd.choice([0, 1800, 1801, 60, 3600 * 5]) * rnd.randint(0, 40))
        rows.append((user, t, rnd.choice([None, 10, 20])))
    rows += [("edge", T0, 1), ("edge", T0 + dt.timedelta(minutes=30), 1), ("edge", T0 + dt.timedelta(minutes=60, seconds=1), 1)]
    return rows


def _brute_sessions(rows, gap=1800):
    by_user = defaultdict(list)
    for u, t, b in rows:
        by_user[u].append((t, b))
    out = []
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        cur = None
        for t, b in items:
            if cur is None or (t - cur[2]).total_seconds() > gap:
                if cur:
                    out.append(tuple(cur))
                cur = [u, t, t, 0, 0]
            cur[2] = t
            cur[3] += 1
            cur[4] += b or 0
        out.append(tuple(cur))
    return sorted(out)


def test_sessionize_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "email string, datetime timestamp_ntz, bytesize long")
    got = sorted(tuple(r) for r in sessionize(df, "email", "datetime", 1800, bytes_col="bytesize").collect())
    assert got == _brute_sessions(rows)
    edge = [g for g in got if g[0] == "edge"]
    assert [e[3] for e in edge] == [2, 1]


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.5 else f"g{rnd.randint(1, 9)}", rnd.randint(0, 50), rnd.random()) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, v long, tie double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("tie").asc()], 7, salts=4).collect()
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))[:7]
        want.update({(g, i + 1): r for i, r in enumerate(ordered)})
    assert {(r["g"], r["rank"]): (r["g"], r["v"], r["tie"]) for r in got} == want


def test_stratified_sample_laws(spark):
    rows = [("big", i % 7) for i in range(2000)] + [("small", i) for i in range(30)] + [("small", 1)] * 5
    df = spark.createDataFrame(rows, "s string, v long")
    got = stratified_sample(df, ["s"], 100, seed=1).collect()
    counts = Counter(r["s"] for r in got)
    assert counts == {"big": 100, "small": 35}
    have = Counter(rows)
    for key, c in Counter((r["s"], r["v"]) for r in got).items():
        assert c <= have[key]
    other = stratified_sample(df, ["s"], 100, seed=2).collect()
    assert sorted(map(tuple, got)) != sorted(map(tuple, other))


def _nearest_rank(values, p):
    values = sorted(values)
    return values[math.ceil(p * len(values) / 100) - 1]


def test_percentiles(spark):
    rnd = random.Random(9)
    rows = [("hot", round(rnd.expovariate(5), 3)) for _ in range(5000)]
    rows += [("few", v) for v in (0.0, 0.5, 0.5, 2.0)] + [("one", 7.0), ("none", None)]
    df = spark.createDataFrame(rows, "route string, v double")
    exact = {r["route"]: r for r in exact_percentiles(df, ["route"], "v").collect()}
    approx = {r["route"]: r for r in approx_percentiles(df, ["route"], "v").collect()}
    for g in ("hot", "few", "one"):
        vals = [v for k, v in rows if k == g and v is not None]
        for p in (50, 95, 99):
            want = _nearest_rank(vals, p)
            assert exact[g][f"p{p}"] == want
            assert abs(approx[g][f"p{p}"] - want) <= 0.0101 * want
        assert exact[g]["count"] == len(vals) == approx[g]["count"]
    assert "none" not in exact


def test_current_rows_keeps_latest_run_with_repeats(spark):
    d1, d2 = dt.date(2025, 1, 6), dt.date(2025, 1, 7)
    w = dt.datetime(2025, 1, 8)
    rows = [
        ("web", d1, "r1", w, "a"), ("web", d1, "r2", w + dt.timedelta(hours=1), "b"),
        ("web", d1, "r2", w + dt.timedelta(hours=1), "b"), ("web", d2, "r3", w, "c"),
        ("web", d2, "r4", w, "d"), ("admin", d1, "r1", w, "e"),
    ]
    df = spark.createDataFrame(rows, "source string, log_date date, run_id string, written_at timestamp_ntz, x string")
    got = sorted(r["x"] for r in current_rows(df).collect())
    assert got == ["b", "b", "d", "e"]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    rows = [(f"e{rnd.randint(1, 60)}", f"ip{rnd.randint(1, 45)}") for _ in range(80)]
    rows += [("gate_user", "gw")] + [(f"e{i}", "gw") for i in range(1, 4)] + [("lonely", None)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    # Both ends of an edge are nodes; an edge without one end links nothing.
    for a, b in (map(find, edge) for edge in rows if None not in edge):
        if a != b:
            parent[max(a, b)] = min(a, b)
    want = {node: find(node) for node in list(parent)}
    df = spark.createDataFrame(rows, "email string, ip string")
    got = {r["node"]: r["component"] for r in connected_components(df, "email", "ip").collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark):
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "c"), ("a", "e")]
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t in edges:
        w[idx[s], idx[t]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (w / np.where(out == 0, 1, out)[:, None]).T @ r
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {row["node"]: row["rank"] for row in pagerank(df, tolerance=1e-13).collect()}
    for name in nodes:
        assert abs(got[name] - r[idx[name]]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-12


def test_filter_funnel_laws(spark):
    df = spark.createDataFrame([("Server",), ("Other",), (None,), ("Phone",), ("Phone",)], "device string")
    stages = [("not Server", F.coalesce(F.col("device") != "Server", F.lit(True))),
              ("not Other", F.coalesce(F.col("device") != "Other", F.lit(True)))]
    got = [tuple(r) for r in filter_funnel(df, stages).orderBy("stage_no").collect()]
    assert got == [(0, "all", 5, 0, None), (1, "not Server", 4, 1, 20.0), (2, "not Other", 3, 1, 25.0)]
    empty = filter_funnel(df.where("false"), stages).orderBy("stage_no").collect()
    assert [r["removed_pct"] for r in empty] == [None, None, None]


def test_profile_and_present_counts(spark):
    df = spark.createDataFrame([("a", "-"), ("a", ""), (None, " - "), ("b", None)], "x string, y string")
    prof = {(r["column_name"], r["value"]): r["requests"] for r in profile(df, ["x", "y"]).collect()}
    assert prof == {("x", "a"): 2, ("x", "b"): 1, ("y", "-"): 1, ("y", ""): 1, ("y", " - "): 1}
    pc = {r["column_name"]: tuple(r)[1:] for r in present_counts(df, ["x", "y"]).collect()}
    assert pc == {"x": (4, 3, 2), "y": (4, 1, 1)}


def test_first_rows_by_id_matches_sort(spark):
    from logsift.plans.line_reports import first_rows_by_id

    rnd = random.Random(2)
    ids = [rnd.randint(0, 10**12) for _ in range(3000)] + [5] * 40 + [10**12 + 7] * 3
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "line_id long, value string")
    for n in (1, 17, 40, 45, 2999, 3043, 5000):
        for exact_below in (10, 100000):
            got = sorted(r["line_id"] for r in first_rows_by_id(df, "line_id", n, buckets=8, exact_below=exact_below).collect())
            assert got == sorted(ids)[:n], (n, exact_below)


def test_first_rows_by_id_orders_no_whole_rows(spark):
    from logsift.plans.line_reports import first_rows_by_id

    # One far id puts all others into a single bucket.
    ids = [*range(300), 7, 7, 10**12]
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "line_id long, value string")
    first = first_rows_by_id(df, "line_id", 200)
    assert sorted(map(tuple, first.collect())) == [(i, f"v{i}") for i in sorted(ids)[:200]]
    assert "TakeOrdered" not in first._jdf.queryExecution().executedPlan().toString()
