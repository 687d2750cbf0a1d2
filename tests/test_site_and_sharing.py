"""Site reports, shared copies of logs and the star schema on small rows made up
for each case."""

from __future__ import annotations

import glob
import hmac
import random
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from logsift.plans import causes, sharing, site, star
from logsift.plans.current import current
from tests.conftest import data_dir

FILE = "web_log/log_01/access_2025-01-06.txt"


def _plain_templates(rows):
    """Templates of (source, path, requests), segment by segment for every row."""
    settled = {(s, p): [] for s, p, _ in rows}
    for at in range(max(p.count("/") for _, p, _ in rows) + 1):
        groups = defaultdict(Counter)
        for s, p, n in rows:
            if len(p.split("/")) > at:
                groups[s, tuple(settled[s, p])][p.split("/")[at]] += n
        for (s, p), done in settled.items():
            if len(p.split("/")) > at:
                same, own = groups[s, tuple(done)], p.split("/")[at]
                stays = same[own] >= 10 and same[own] * 100 >= sum(same.values()) and own != ":any"
                done.append(own if stays else ":any")
    found = defaultdict(Counter)
    for s, p, n in rows:
        found[s]["/".join(settled[s, p])] += n
    return {(s, t): n for s, c in found.items() for t, n in c.items()}


def test_templates_match_settling_row_by_row(spark):
    rng = random.Random(3)
    names = ["", "a", "b", "c", ":any", "É", *map(str, range(300))]
    weights = [3, 40, 20, 8, 8, 2, *[0.3] * 300]
    paths = Counter((rng.choice(["web", "admin"]), "/" + "/".join(rng.choices(names, weights, k=rng.randint(0, 5)))) for _ in range(6000))
    paths["web", "no slash"] += 12
    paths["web", "/a" + "/x" * 400] += 1
    rows = [(s, p, n) for (s, p), n in paths.items()]
    got = site.settle_templates(spark.createDataFrame(rows, "source string, path string, requests long"))
    assert got.count() == len(rows)
    assert {(r.source, r.template): r.n for r in got.groupBy("source", "template").agg(F.sum("requests").alias("n")).collect()} == _plain_templates(rows)


def _plain_term(link):
    if link is None or "?" not in link:
        return None
    found = [p[2:] for p in link.split("?", 1)[1].split("#", 1)[0].split("&") if p.startswith("q=")]
    if not found:
        return None
    try:
        text = unquote_to_bytes(found[0].replace("+", " ")).decode()
    except UnicodeDecodeError:
        text = found[0]
    return text.strip(" ").lower() or None


def test_search_terms_are_decoded_like_a_plain_decoder(spark):
    links = [
        None, "", "/s", "/s?q=", "/s?q=+%20+", "/s?q=Red+Shoes&q=no", "/s?x=1&q=%ED%95%9C%EA%B8%80", "/s?q=100%", "/s?q=100%+%zz%4", "/s?q=%FF%41+b", "/s?q=%EF%BF%BD",
        "/s?q=%EF%BF%BD%C3", "/s?q=%C3%EF%BF%BD%A9", "/s?q=a?b#q=c", "/s#?q=d", "/s?aq=1", "/s?q=É%C3%89", "/s?q=%ed%a0%80", "/s?q=a=b%26c", "/s?q=\n%0A", "/s?q=%2541", "/s?q=�",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(links)], "i int, link string")
    got = {links[r.i]: r.t for r in df.select("i", site.search_term(F.col("link")).alias("t")).collect()}
    assert got == {v: _plain_term(v) for v in links}


def _plain_pseudonyms(line, key):
    parts = line.split(" ", 10)
    for i in range(3):
        if parts[i] != "-":
            token = "".join(c.lower() if c.isascii() else c for c in parts[i]) if i == 2 else parts[i]
            parts[i] = hmac.new(key, token.encode(), "sha256").hexdigest()
    parts[6] = parts[6].split("?")[0]
    referer, rest = re.fullmatch(r'"((?:[^"\\]|\\.)*)"(.*)', parts[10], re.S).groups()
    parts[10] = f'"{referer.split("?")[0]}"{rest}'
    return " ".join(parts)


@pytest.mark.parametrize("key", ["example-key", "k" * 70])
def test_shared_logs_match_keyed_hashes(spark, tmp_path, key):
    made_up = [
        '10.0.0.1 - Ann@Example.org [06/Jan/2025:10:00:00 +0900] GET /a?name=ann HTTP/1.0 200 5 "http://x.example/?q=ann" "A?b" "-" 0.1',
        '10.0.0.1 id ann@example.ORG [06/Jan/2025:10:00:00 +0900] GET ?x HTTP/1.0 200 5 "" "A" "-" 0.1',
        r'10.0.0.2 - É@x [- +0900] GET /b "x" 200 5 "http://x/\"a\\?b\"c?d" "\"?" "-" -',
        '- - - [06/Jan/2025:10:00:00 +0900] GET /a HTTP/1.0 200 5 "-" "A" "-" 0.1',
    ]
    rows = [(i, FILE, v) for i, v in enumerate([*made_up, made_up[0], "cut off ann@example.org", ""])]
    lines = spark.createDataFrame(rows + rows[:1], "line_id long, file_path string, value string")
    out, aside = str(tmp_path / "shared"), str(tmp_path / "aside")
    shared = sharing.pseudonymise_lines(lines, key, out, aside)
    want = Counter((i, f, _plain_pseudonyms(v, key.encode())) for i, f, v in [*rows[:5], rows[0]])
    assert Counter(map(tuple, shared.collect())) == want
    written = [v for p in sorted(glob.glob(f"{out}/*/part-*")) for v in open(p, encoding="utf-8").read().split("\n")[:-1]]
    assert written == [v for _, _, v in sorted(want.elements())]
    assert {r.line_id for r in spark.read.parquet(aside).collect()} == {5, 6}
    with pytest.raises(Exception, match="already exists"):
        sharing.pseudonymise_lines(lines, key, out, aside)


def test_star_schema_keeps_ids_and_gives_rows_back(spark, tmp_path):
    root, rows = str(tmp_path / "star"), current(spark, data_dir("odd"))
    days = sorted(r.log_date for r in rows.select("log_date").distinct().collect())
    early = rows.where(F.col("log_date") <= days[len(days) // 2])
    first = {(r.dimension, r.member): r.member_id for r in star.load_star(early, root).collect()}
    loaded = star.load_star(rows, root).collect()
    ids = {(r.dimension, r.member): r.member_id for r in loaded}
    assert len(ids) == len(loaded) == len({(r.dimension, r.member_id) for r in loaded}) > len(first) and first.items() <= ids.items()
    assert Counter({(r.dimension, r.member): r.requests for r in loaded}) == Counter((d, r[d]) for r in rows.collect() for d in star.DIMENSIONS if r[d] is not None)
    assert sorted(star.load_star(rows, root).collect()) == sorted(loaded)
    back = star.with_texts(star.requests(spark, root), star.members(spark, root)).select(*rows.columns)
    as_text = lambda df: df.select(*[F.col(c).cast("string") for c in rows.columns])
    assert back.count() == rows.count() and as_text(back).exceptAll(as_text(rows)).isEmpty()


def test_causes_of_a_jump_count_missing_values(spark):
    quiet = [("web", "2025-01-06", "a", "/", "200", "X", "Y")] * 10 + [("web", "2025-01-06", None, "/", "200", None, "Y")] * 5
    loud = [("web", "2025-01-13", f"ip{i}", None, "404", "X", "Y") for i in range(60)] + [("web", "2025-01-13", None, "/", "200", None, "Y")] * 15
    rows = spark.createDataFrame(quiet + loud, "source string, log_date string, ip string, route string, status_code string, browser string, device string")
    got = {(r.grouped_by, r.ip, r.route, r.status_code, r.browser, r.device): (r.requests, r.requests_before) for r in causes.causes_of_jumps(rows.withColumn("log_date", F.to_date("log_date"))).collect()}
    want = {}
    for names in causes.SUBSETS:
        keyed = lambda r: (",".join(names), *[v if c in names else None for c, v in zip(causes.CAUSES, r[2:], strict=True)])
        new, old = Counter(map(keyed, loud)), Counter(map(keyed, quiet))
        want |= {k: (n, old[k]) for k, n in new.items() if (n - old[k]) / 60 >= 0.1}
    assert got == want and len(got) > 20
