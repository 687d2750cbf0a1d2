"""Language identification with a small convolutional network over bytes.

The network embeds bytes, convolves them with filters of several widths,
keeps each filter's maximum over a fixed-length window and ends in a softmax.
It is trained with numpy on labelled texts.  For prediction, embedding and
filters are folded into lookup tables by pairs of bytes, and a text's windows,
which cover all of it, vote by their mean log-probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import documents
from logsift.llm.words import text_bytes

WINDOW = 256
#: Widths are even, so that filters fold into tables by pairs of bytes.
WIDTHS, FILTERS, EMBEDDING = (2, 4), 12, 8
#: Labelled texts that a model is fitted on at most, per language.
SAMPLE = 1500
UNKNOWN = "und"
#: Texts judged at a time, which bounds a task's memory.
TOGETHER = 500


@dataclass
class Network:
    """``filters[w]`` maps ``w`` embedded bytes to ``FILTERS`` values; the
    pooled values of all widths go through ``weights`` and ``bias``."""

    labels: list[str]
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    shifts: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's maximum over each window, and where it was."""
        best, places = [], []
        for width, f in self.filters.items():
            n = windows.shape[1] - width + 1
            out = sum((self.embedding @ f[j])[windows[:, j : n + j]] for j in range(width))
            place = out.argmax(1)
            best.append(np.maximum(np.take_along_axis(out, place[:, None], 1)[:, 0] + self.shifts[width], 0))
            places.append(place)
        return np.concatenate(best, 1), np.concatenate(places, 1)

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Per width, the filters' outputs by each pair of bytes they read."""
        one = {w: [self.embedding @ f[j] for j in range(w)] for w, f in self.filters.items()}
        fold = lambda a, b: (a[:, None] + b[None]).reshape(1 << 16, -1).astype(np.float32)
        return {w: [fold(t[j], t[j + 1]) for j in range(0, w, 2)] for w, t in one.items()}

    def log_probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Per window and label; ``tables`` are this network's own."""
        pairs = windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]
        best = []
        for width, parts in tables.items():
            n = windows.shape[1] - width + 1
            # Places lead, so that the maximum runs along whole rows of filters.
            out = parts[0].take(pairs[:, :n].T, axis=0)
            for j, part in enumerate(parts[1:], 1):
                out += part.take(pairs[:, 2 * j : 2 * j + n].T, axis=0)
            best.append(np.maximum(out.max(0) + self.shifts[width], 0))
        scores = np.concatenate(best, 1) @ self.weights + self.bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def cut_windows(texts: pa.Array, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in windows of ``size``, and each text's number of
    windows.  The last window of a text is filled up with zeros."""
    data, starts = text_bytes(texts)
    length = np.diff(starts)
    count = np.maximum(-(-length // size), 1)
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()) * size, np.uint8)
    out[np.arange(len(data)) + np.repeat(first * size - starts[:-1], length)] = data
    return out.reshape(-1, size), count


def train(texts: list[str], labels: list[str], steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Network:
    """A network fitted by Adam to random windows, each text as often as another."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    windows, count = cut_windows(pa.array(texts, pa.string()))
    first = np.cumsum(count) - count
    scale = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape)
    net = Network(
        names, scale(256, EMBEDDING), {w: scale(w, EMBEDDING, FILTERS) for w in WIDTHS}, {w: np.zeros(FILTERS) for w in WIDTHS},
        scale(FILTERS * len(WIDTHS), len(names)), np.zeros(len(names)),
    )
    params = [net.embedding, *net.filters.values(), *net.shifts.values(), net.weights, net.bias]
    moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in params], 0
    while step < steps:
        chosen = first + rng.integers(0, count)
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            x = windows[chosen[rows]]
            hidden, places = net.pooled(x)
            scores = hidden @ net.weights + net.bias
            p = np.exp(scores - scores.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), target[rows]] -= 1
            p /= len(rows)
            back = (p @ net.weights.T) * (hidden > 0)
            embedding, filters, shifts = np.zeros_like(net.embedding), [], []
            for k, (width, f) in enumerate(net.filters.items()):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                g, at = back[:, part], places[:, part]
                seen = x[np.arange(len(x))[:, None, None], at[:, :, None] + np.arange(width)]
                filters.append(np.einsum("nf,nfwe->wef", g, net.embedding[seen]))
                np.add.at(embedding, seen, np.einsum("nf,wef->nfwe", g, f))
                shifts.append(g.sum(0))
            step += 1
            for value, grad, (m, v) in zip(params, [embedding, *filters, *shifts, hidden.T @ p, p.sum(0)], moments, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Network:
    """A network for rows (text, lang); null texts and languages are left out.

    It is fitted on about ``sample`` texts of each language at most, chosen by
    hash; copies of a text are chosen together and count once.
    Texts are learned from in parts of ``16 * WINDOW`` characters, taken from
    anywhere in them.  Languages count as few.  Without any labelled text the
    network has no labels and judges nothing."""
    rows = labelled.where("text is not null and lang is not null and length(text) > 0")
    share = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["lang"]: r["n"] for r in share.collect()}
    if not counts:
        return Network([], np.zeros(0), {}, {}, np.zeros(0), np.zeros(0))
    odds = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 40)) / float(1 << 40)
    # A part of each text is enough to learn from.  It may be anywhere, as texts
    # can open with a notice in another language; prediction reads all of them.
    spare = F.greatest(F.length("text") - 16 * WINDOW, F.lit(0))
    start = F.pmod(F.xxhash64(F.lit("part"), "text"), spare + 1).cast("int") + 1
    part = F.substring("text", start, F.lit(16 * WINDOW))
    chosen = rows.where(draw < odds[F.col("lang")]).select(part.alias("text"), "lang").distinct().toPandas()
    chosen = chosen.sort_values(["lang", "text"])
    return train(chosen["text"].tolist(), chosen["lang"].tolist())


def language(net: Network, text: str = "text") -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct: the language
    and its mean probability over all windows of the text.  A text that is
    null or has no letter gets ``und`` and 0, and so does every text if the
    network has no labels."""
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not net.labels:
        return none
    names = np.array(net.labels, dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        tables, means = net.tables(), [np.zeros((0, len(names)))]
        for at in range(0, len(texts), TOGETHER):
            windows, count = cut_windows(pa.Array.from_pandas(texts.iloc[at : at + TOGETHER], type=pa.string()))
            logs = np.concatenate([net.log_probabilities(windows[i : i + 64], tables) for i in range(0, len(windows), 64)])
            means.append(np.add.reduceat(logs, np.cumsum(count) - count) / count[:, None])
        mean = np.concatenate(means)
        mean = np.exp(mean - mean.max(1, keepdims=True))
        return pd.DataFrame({"lang_pred": names[mean.argmax(1)], "score": mean.max(1) / mean.sum(1)})

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, judge(text)).otherwise(none)


def in_known_language(docs: DataFrame, net: Network, least: float = 0.5) -> DataFrame:
    """``docs`` without texts of no language, or of none with at least ``least``
    probability.  All columns are kept as they are; a network without labels
    has nothing to judge by and keeps every row."""
    if not net.labels:
        return docs
    known = lambda found: (found["lang_pred"] != UNKNOWN) & (found["score"] >= least)
    return docs.where(F.exists(F.array(language(net)), known))


def held_out(key: str = "doc_id") -> Column:
    """Documents that no language model learns from: a third, by checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    net = fit(documents(spark, tables_dir, "doc_id", "text", "lang").where(~held_out()).select("text", "lang"))
    return docs.select("doc_id", held_out().alias("held_out"), language(net).alias("found")).select("doc_id", "held_out", "found.*")
