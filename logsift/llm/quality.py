"""A quality classifier: gradient-boosted trees over document statistics.

Statistics come from the bytes and words of each whole text; the trees are
grown on histograms of binned statistics from a bounded labelled sample, and
kept as flat arrays that a whole batch walks through level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import documents, stored
from logsift.llm.words import hash_words, shingles, text_bytes
from logsift.sources.tables import read_table

#: Labelled documents that a model is fitted on at most.
SAMPLE = 50_000
#: Score from which a document counts as good.
ACCEPT = 0.3

_KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 11, 12, 13, 32), "line": (10,),
    "stop": (46,), "comma": (44, 58, 59), "mark": (33, 63), "bar": (124,), "bracket": (40, 41, 60, 62, 91, 93, 123, 125),
    "quote": (34, 39, 96), "symbol": (35, 36, 37, 38, 42, 43, 47, 61, 64, 92, 94, 95, 126), "other": range(128, 256),
}
STATISTICS = (
    *(f"{kind}_share" for kind in _KINDS), "log_bytes", "log_words", "word_bytes", "distinct_words", "top_word", "distinct_runs", "line_words",
)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros."""
    data, starts = text_bytes(texts)
    n = np.diff(starts)
    full, out = np.flatnonzero(n), np.zeros((len(texts), len(STATISTICS)), np.float32)
    if not len(full):
        return out
    of_byte = np.full(256, len(_KINDS), np.uint8)
    for k, kind in enumerate(_KINDS.values()):
        of_byte[list(kind)] = k
    kinds, lines = of_byte[data], list(_KINDS).index("line")
    for k in range(len(_KINDS)):
        out[full, k] = np.add.reduceat(kinds == k, starts[full], dtype=np.int32) / n[full]
    words = hash_words(texts)
    runs, count = shingles(words, 5), np.diff(words.bounds)
    k = len(_KINDS)
    out[:, k], out[:, k + 1] = np.log1p(n), np.log1p(count)
    some = np.maximum(count, 1)
    out[:, k + 2] = n / some
    for i in np.flatnonzero(count):
        each = np.unique(words.of(i), return_counts=True)[1]
        out[i, k + 3], out[i, k + 4] = len(each) / count[i], each.max() / count[i]
        out[i, k + 5] = len(np.unique(runs.of(i))) / len(runs.of(i))
    out[:, k + 6] = np.log1p(count / (out[:, lines] * n + 1))
    return out


@dataclass
class Trees:
    """Full binary trees of equal depth: ``feature`` and ``limit`` by tree and
    node in level order, ``leaf`` values by tree, and the score to start from."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - inner] if node.size else 0
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, positive: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 1.0) -> Trees:
    """Boosted trees for the logistic loss, split on histograms of ``bins``
    quantile bins.  A node that no split improves passes all rows left."""
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], 1)
    share = np.clip(positive.mean(), 1e-3, 1 - 1e-3)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, total = np.zeros((trees, 2**depth)), np.full(len(rows), start)
    offsets = np.arange(rows.shape[1]) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = positive - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (node - first)[:, None] * (rows.shape[1] * bins) + offsets + binned
            shape = (width, rows.shape[1], bins)
            g, h = (
                np.bincount(cell.ravel(), np.repeat(v, rows.shape[1]), width * rows.shape[1] * bins).reshape(shape).cumsum(2) for v in (slope, bend)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(width, -1).max(1) > 1e-6):
                f, b = divmod(int(best[k]), bins)
                feature[t, first + k], limit[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > limit[t, node])
        up, down = (np.bincount(node - inner, v, 2**depth) for v in (slope, bend))
        leaf[t] = rate * up / (down + 1)
        total += leaf[t, node - inner]
    return Trees(feature, limit, leaf, start)


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``stats``, the statistics of each text (null: empty), a row
    for each row of ``docs``."""

    def measure(batches):
        for batch in batches:
            values = statistics(batch.column(1))
            bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))], ["doc_id", "stats"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(measure, f"doc_id {kind}, stats array<float>")


def fit(measured: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Trees for rows (doc_id, stats) and ``labels`` (doc_id, quality 0 or 1).

    About ``sample`` labelled rows at most are used, chosen by hash; null
    labels are left out, and repeated rows count as often as they are there.
    Without any label there are no trees, which give every text 0.5."""
    labels = labels.where("quality is not null").select("doc_id", "quality")
    n = labels.count()
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = measured.join(labels.where(draw < min(1.0, sample / max(n, 1))), "doc_id").toPandas()
    if not len(chosen):
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    chosen = chosen.sort_values("doc_id")
    return grow(np.stack(chosen["stats"].to_numpy()), chosen["quality"].to_numpy(float))


def scored(measured: DataFrame, trees: Trees) -> DataFrame:
    """``measured`` with ``score``, the probability of good quality."""

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.stack(stats.to_numpy())) if len(stats) else [], dtype=float)

    return measured.withColumn("score", score("stats"))


def held_out(key: str = "doc_id") -> Column:
    """Documents that no quality model learns from: a fifth, by checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned from four fifths of the labels."""
    measured = stored(with_statistics(documents(spark, tables_dir, "doc_id", "text")), "statistics")
    labels = read_table(spark, tables_dir, "labels", ("doc_id", "quality"))
    rated = scored(measured, fit(measured, labels.where(~held_out())))
    return rated.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
