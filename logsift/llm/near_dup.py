"""Similarity join of documents on the Jaccard similarity of word n-grams.

MinHash bands propose which texts may be similar, groups of such texts are
compared in blocks, and a pair is given up as soon as its MinHash values make
it improbable that it reaches the threshold; what is left is verified on the
exact n-gram sets.  Blocks return one row per text, never one per pair, so
even a large group of near copies stays small.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.runs import runs
from logsift.llm.store import documents, stored
from logsift.llm.words import hash_words, mixed, shingles
from logsift.operators.graph import connected_components

SHINGLE = 5
THRESHOLD = 0.8
#: Two texts meet if all ``ROWS`` values of any of ``BANDS`` bands agree: at
#: similarity 0.8 they fail to with probability 7e-5, at 0.9 with 1e-9.
BANDS, ROWS = 24, 5
#: MinHash values compared at a time, and the posterior probability of
#: reaching the threshold below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
#: A block of texts that are compared with each other or with another block.
BLOCK_TEXTS, BLOCK_CHARS = 1000, 8_000_000

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND = _rng.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def minhash(grams, functions: int = BANDS * ROWS) -> np.ndarray:
    """One row of MinHash values per text of ``grams`` that has any n-gram;
    other rows are zero."""
    values = np.zeros((len(grams.bounds) - 1, functions), np.uint32)
    full = np.flatnonzero(np.diff(grams.bounds))
    low = (grams.hashes >> np.uint64(32)).astype(np.uint32)
    ends = grams.bounds[full + 1]
    at = 0
    while at < len(full):
        first = grams.bounds[full[at]]
        end = max(at + 1, int(np.searchsorted(ends, first + 32_768, "right")))
        part, starts = low[first : ends[end - 1]], grams.bounds[full[at:end]] - first
        for k in range(functions):
            values[full[at:end], k] = np.minimum.reduceat(part * _FACTORS[k] + _SHIFTS[k], starts)
        at = end
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each row of MinHash values."""
    grouped = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    return mixed((grouped * _BAND).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` with which a pair stays.

    With a uniform prior, the posterior probability that the similarity
    reaches the threshold after m of n matches is P(Binomial(n + 1, t) <= m).
    """
    n, below = compared + 1, 0.0
    for m in range(n):
        below += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if below >= tolerance:
            return m
    return compared


def similar(texts: pa.Array, block: np.ndarray | None = None, threshold: float = THRESHOLD):
    """For each text, the indices of the later texts with at least
    ``threshold`` of their n-grams in common.  With ``block``, only texts of
    different blocks are compared."""
    grams = shingles(hash_words(texts), SHINGLE)
    values = minhash(grams, 4 * STEP)
    sets = [np.unique(grams.of(i)) for i in range(len(texts))]
    size = np.array([len(s) for s in sets])
    known, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(ids, np.cumsum(size)[:-1])
    mark = np.zeros(len(known), bool)
    limits = [least_matches(n, threshold) for n in range(STEP, 4 * STEP + 1, STEP)]
    for i in range(len(texts)):
        others = np.arange(i + 1, len(texts))
        shorter, longer = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
        others = others[(shorter > 0) & (shorter >= threshold * longer)]
        if block is not None:
            others = others[block[others] != block[i]]
        matches = np.zeros(len(others), np.int64)
        for step, least in enumerate(limits):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[others, part] == values[i, part]).sum(1)
            others, matches = others[matches >= least], matches[matches >= least]
        if len(others):
            mark[sets[i]] = True
            common = np.array([np.count_nonzero(mark[sets[j]]) for j in others])
            mark[sets[i]] = False
            others = others[common >= threshold * (size[i] + size[others] - common) - 1e-9]
        yield i, others


def _verify(threshold: float):
    def verify(batches):
        for group in runs(batches, 3):
            block, node, copies = (np.asarray(group.column(i).combine_chunks()) for i in (3, 4, 5))
            across = group.column(1)[0].as_py() != group.column(2)[0].as_py()
            _, once = np.unique(node, return_index=True)
            texts, block, node, copies = group.column(6).combine_chunks().take(pa.array(once)), block[once], node[once], copies[once]
            links, root = np.zeros(len(once), np.int64), np.arange(len(once))
            for i, others in similar(texts, block if across else None, threshold):
                links[i] += copies[others].sum()
                links[others] += copies[i]
                joined = np.unique(root[[i, *others]])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked])], ["node", "to", "links"]
            )

    return verify


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_id`` (least doc_id with exactly
    this text), ``class_id`` (least doc_id that links lead to, directly or in a
    chain) and ``n_links`` (other documents at or above ``threshold``, counting
    exact copies).

    Keys are integers.  Words are runs of non-space characters; a text of fewer
    than five words has one n-gram, all its words.  Null texts are empty; texts
    without words link only to their exact copies.  Rows without a key come
    back with null ids.  Repeated rows count as copies, different texts under
    one key are compared each on its own, and other columns are ignored.
    """
    return _classified(docs, threshold, key, text).drop("digest", "stays")


def _classified(docs: DataFrame, threshold: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``similar_documents`` with each text's ``digest`` and whether the row
    ``stays`` if only the first document of each class does."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", _digest("text"))

    def sign(batches):
        for batch in batches:
            grams = shingles(hash_words(batch.column(2)), SHINGLE)
            keys, full = band_keys(minhash(grams)), np.diff(grams.bounds) > 0
            bounds = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[full].ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), bands], ["doc_id", "digest", "chars", "bands"])

    signed = stored(
        rows.select("doc_id", "digest", "text", F.length("text").cast("long").alias("chars")).mapInArrow(
            sign, "doc_id long, digest binary, chars long, bands array<long>"
        ),
        "signatures",
    )
    texts = (
        signed.where("doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"), F.first("chars").alias("chars"), F.first("bands").alias("bands"))
    )
    # Texts are told apart by a number of their own, as a doc_id may repeat.
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    keyed = texts.select("node", F.explode("bands").alias("band"))
    leads = keyed.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead <> last")
    near = connected_components(keyed.join(leads, "band").select("node", "lead").where("node <> lead"), "node", "lead")

    members = near.join(texts.drop("bands"), "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("long").alias("blocks")
    )
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    wanted = placed.select(F.col("text_id").alias("doc_id"), "digest", "node", "component", "block", "blocks", "copies")
    compared = (
        rows.join(wanted, ["doc_id", "digest"])
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "node", "copies", "text")
        .repartition("component", "lo", "hi").sortWithinPartitions("component", "lo", "hi")
    )
    links = stored(compared.mapInArrow(_verify(threshold), "node long, to long, links long"), "links")
    classes = connected_components(links, "node", "to")
    own = texts.select("digest", "node", "text_id", "copies")
    first = classes.join(own, "node").groupBy("component").agg(F.min(F.struct("text_id", "node")).alias("first"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = own.join(classes.join(first, "component").select("node", "first"), "node", "left").join(counts, "node", "left")
    known = F.col("doc_id").isNotNull()
    leads = (F.col("doc_id") == F.col("text_id")) & F.coalesce(F.col("first.node") == F.col("node"), F.lit(True))
    return signed.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id",
        F.when(known, F.col("text_id")).alias("text_id"),
        F.when(known, F.coalesce("first.text_id", "text_id")).alias("class_id"),
        F.when(known, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
        "digest",
        (~known | leads).alias("stays"),
    )


def one_per_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class of similar ones, the one with
    the least doc_id.  Rows without an id stay, and so do rows equal in both
    doc_id and text to one that stays."""
    dropped = _classified(docs, threshold).where("not stays").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    return docs.join(dropped, (docs["doc_id"] == dropped["_id"]) & (_digest("text") == dropped["_digest"]), "left_anti")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its class of near-duplicates and how many other
    documents have at least 0.8 of their five-word runs in common with it."""
    return similar_documents(documents(spark, tables_dir, "doc_id", "text"))
