"""Ranked search against a plain scan.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from logsift.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _plainly(docs, queries, k):
    docs = [(key, terms) for key, text in docs if (terms := _terms(text))]
    n, total, out = len(docs), sum(t.total() for _, t in docs), []
    holders = Counter(w for _, terms in docs for w in terms)
    for item, text in queries:
        scores = []
        for key, terms in docs:
            m = 100 - 25 + 25 * terms.total() * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * terms[w] // (1000 * terms[w] + 12 * m))
                for w, times in _terms(text).items() if w in terms
            )
            scores += [(-score, key)] if score else []
        out += [(item, i, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.choice([3, 40, 200]))) for _ in range(900)]
    return [*made, *made[:50], None, "", "...", "É W1 w1", "a" * 1024 + "b" * 1024, "b" * 1024 + "a" * 1024, "w1 " * 70_000]


@pytest.fixture(scope="module")
def queries(texts):
    return [*enumerate(texts[:40]), (40, "w1 W1 é"), (41, None), (42, "unknown"), (43, "a" * 1024 + "b" * 1024)]


def test_best_documents_equal_a_plain_scan(spark, texts, queries):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    index = ranking.index(docs.repartition(3))
    assert sorted(map(tuple, ranking.search(index, asked, 7).collect())) == _plainly(enumerate(texts), queries, 7)
    assert ranking.search(index, asked.limit(0)).count() == 0
    assert ranking.search(ranking.index(docs.limit(0)), asked).count() == 0


def test_queries_are_answered_in_blocks_over_several_segments(spark, texts, queries, monkeypatch):
    monkeypatch.setattr(ranking, "TOGETHER", 15)
    monkeypatch.setattr(ranking, "SEGMENT_WORDS", 5_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(40)
    found = ranking.search(ranking.index(docs), spark.createDataFrame(queries, "item_id long, text string"), 5)
    assert sorted(map(tuple, found.collect())) == _plainly(enumerate(texts), queries, 5)


def test_blocks_out_of_reach_stay_compressed(monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW", 256)
    n = 20_000
    common, rare = np.full(n, 1, np.uint64), np.uint64(2)
    hashes = np.concatenate([np.append(common[:1], [rare] * (i % 997 == 0)) for i in range(n)]).astype(np.uint64)
    sizes = np.where(np.arange(n) % 997 == 0, 2, 1)
    segment = ranking.Segment.of(np.arange(n), hashes, sizes)
    read = []
    whole = ranking.Segment.postings
    monkeypatch.setattr(ranking.Segment, "postings", lambda self, blocks: read.extend(blocks) or whole(self, blocks))
    none = np.empty(0, np.int64)
    query = ranking.Query(np.array([1, 2], np.uint64), np.array([10, 7000]), 3, none, none)
    spread = 75 + 25 * sizes
    query.visit(segment, spread, ranking._gain(segment.heads["most"].astype(np.int64), 75 + 25 * segment.heads["shortest"].astype(np.int64)))
    assert query.keys.tolist() == [0, 997, 1994]
    of_common = segment.blocks[1]
    assert sum(b < of_common for b in read) < of_common / 4
