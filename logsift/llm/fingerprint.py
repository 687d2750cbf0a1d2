"""Document fingerprints that survive edits (I-Match with random lexicons).

Only terms within a band of inverse document frequency count: common words
say little and one-off words are often noise.  A fingerprint hashes a text's
distinct terms several times, each time only those in another random subset
of the lexicon, so an edit changes some of its parts and leaves the others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import ALPHANUMERIC, hash_words, mixed

#: Share of documents that hold a term: IDF from ln 10 = 2.3 to ln 1000 = 6.9.
RAREST, COMMONEST = 0.001, 0.1
SUBSETS = 32
#: Other terms count too, half as many of them for every so many lexicon terms.
HALVED_BY = 16
#: Texts marked at a time, which bounds a task's memory.
TOGETHER = 500
#: Terms that a task holds before it passes their counts on.
COUNTED_TOGETHER = 8_000_000

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SUBSETS, dtype=np.uint64) | np.uint64(1)


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct terms end to end, and their bounds."""
    words = hash_words(texts, ALPHANUMERIC)
    sets = [np.unique(words.of(i)) for i in range(len(texts))]
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms that at least ``rarest`` and at most
    ``commonest`` of all documents hold.

    Every task counts the terms of its own documents, and Spark adds the
    counts up.  Only the lexicon itself reaches the driver; it has at most
    (mean distinct terms) / ``rarest`` terms, however many documents there
    are."""

    def count(batches):
        held = []
        for batch in batches:
            held.append(_distinct(batch.column(0))[0])
            if sum(map(len, held)) > COUNTED_TOGETHER:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(held):
        terms, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    n = docs.count()
    totals = docs.select(F.col(text).cast("string")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = totals.where(F.col("n").between(rarest * n, commonest * n)).select("term").toPandas()
    return np.sort(kept["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, terms: np.ndarray) -> list[str]:
    """One fingerprint per text: its subset level and ``SUBSETS`` 16-bit hashes
    at that level and the next, in hex.

    At level n a subset keeps one in 2**n lexicon terms; a text's level leaves
    it about one term per subset, so long and short texts are equally
    sensitive.

    A text with few lexicon terms is judged by its other terms as well.  Their
    share falls by half for every ``HALVED_BY`` lexicon terms, so that one term
    more or less never changes what a text is judged by.  A text without any
    term has an empty fingerprint."""
    found, bounds = _distinct(texts)
    inside = np.append(terms, 0)[np.searchsorted(terms, found)] == found
    per_text = np.add.reduceat(np.append(inside, False), bounds[:-1], dtype=np.int64) * (np.diff(bounds) > 0)
    share = np.exp2(-per_text / HALVED_BY)
    inside |= (mixed(found) >> np.uint64(11)) * 2.0**-53 < np.repeat(share, np.diff(bounds))
    found, owner = found[inside], np.repeat(np.arange(len(texts)), np.diff(bounds))[inside]
    count = np.bincount(owner, minlength=len(texts))
    level = np.maximum(np.round(np.log2(np.maximum(count, 1))), 0).astype(np.uint64)
    out = np.zeros((len(texts), 2, SUBSETS), np.uint64)
    full, first = np.flatnonzero(count), (np.cumsum(count) - count)[count > 0]
    for k, seed in enumerate(_SEEDS if len(found) else ()):
        drawn = mixed(found * seed)
        for up in (0, 1):
            kept = drawn & ((np.uint64(1) << (level[owner] + np.uint64(up))) - np.uint64(1)) == 0
            total = np.add.reduceat(np.where(kept, mixed(drawn), 0), first)
            some = np.add.reduceat(kept, first, dtype=np.int64) > 0
            out[full, up, k] = np.where(some, mixed(total) % np.uint64(65535) + np.uint64(1), 0)
    codes = out.astype(">u2").reshape(len(texts), -1)
    return [f"{int(level[i]):02x}{codes[i].tobytes().hex()}" if count[i] else "" for i in range(len(texts))]


def _alike(a: str | None, b: str | None) -> float:
    if not a or not b:
        return float(a == b and a is not None)
    one, two = (np.frombuffer(bytes.fromhex(x[2:]), ">u2").reshape(2, SUBSETS) for x in (a, b))
    apart = int(b[:2], 16) - int(a[:2], 16)
    if abs(apart) > 1:
        return 0.0
    left, right = (one[max(apart, 0)], two[max(-apart, 0)])
    either = (left > 0) | (right > 0)
    return float((left == right)[either].mean()) if either.any() else float(a == b)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of subsets with
    the same terms, of those with any.  A null is like nothing."""

    @F.pandas_udf("double")
    def alike(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([_alike(x, y) for x, y in zip(one, two, strict=True)], dtype=float)

    return alike(a, b)


def fingerprint(text: Column | str, terms: np.ndarray) -> Column:
    """The fingerprint of a text column (null: empty text) for a ``lexicon``."""

    @F.pandas_udf("string")
    def mark(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[i : i + TOGETHER] for i in range(0, len(texts), TOGETHER)]
        marks = [m for part in parts for m in fingerprints(pa.Array.from_pandas(part, type=pa.string()), terms)]
        return pd.Series(marks, dtype=object)

    return mark(text)
