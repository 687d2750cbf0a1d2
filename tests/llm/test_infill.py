"""Fill-in-the-middle texts against a plain version.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from logsift.llm import infill


def _plainly(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return key, len(tokens), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return key, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return key, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_texts_are_rearranged_and_restored(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["word", "a", " ", "é", "日", "\n", "😀", "<", "P>"], k=rng.choice([1, 5, 300]))) for _ in range(300)]
    texts += [None, "", "<M>", "x" * 200_000, "é" * 100_000, "has <P> inside"]
    keyed = [*enumerate(texts), (None, "no key"), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in keyed], "doc_id long, text string, form string")
    got = infill.fill_in_middle(docs).select("*", infill.restored())
    assert Counter(map(tuple, got.collect())) == Counter(_plainly(i, t) for i, t in keyed)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.3, 0.5, 0.999, 1.0])
def test_every_container_selects_its_places(share):
    places = np.flatnonzero(np.random.default_rng(3).random(300_000) < share) + 70_000
    found = infill.BorderSet()
    for part in np.array_split(places, 7):
        found.add(part)
    found.close()
    assert (found.select(np.arange(len(places))[::-1]) == places[::-1]).all()
    kinds = {0.001: infill.Places, 0.3: infill.Bitmap, 0.5: infill.Bitmap, 0.999: infill.Runs, 1.0: infill.Runs}
    assert isinstance(found.containers[1], kinds[share])
