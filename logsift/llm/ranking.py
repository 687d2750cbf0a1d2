"""Ranked lexical search over an inverted index kept in segments.

Each task turns its documents into segments of bounded size: sorted terms, and
for each term its postings in compressed blocks with the greatest term count
and the shortest text of each block.  Nothing is shuffled, neither to build the
index nor to search it.

A search visits a segment's documents window by window.  The lists whose bounds
together cannot reach a query's current best scores are not essential: they
only add to documents that the other lists propose, and a block of such a list
is decompressed only for documents that its bound leaves a chance.  Each task
keeps one heap per query over its segments, and the heaps are merged at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import documents, stored
from logsift.llm.words import ALPHANUMERIC, hash_words
from logsift.operators.topk import top_k_per_group
from logsift.sources.tables import read_table

#: A segment is closed once it holds so many words.
SEGMENT_WORDS = 2_000_000
BLOCK = 128
#: Documents visited between two looks at a query's best scores.
WINDOW = 2048
#: Queries that are answered in one pass over the index.
TOGETHER = 2000
#: A block of postings: its first and last document, greatest term count,
#: shortest text, place in the data, length, and bytes per document and count.
HEAD = np.dtype([("first", "<u4"), ("last", "<u4"), ("most", "<u4"), ("shortest", "<u4"), ("at", "<u4"), ("length", "<u2"), ("wide", "u1"), ("high", "u1")])
NO_KEY = np.iinfo(np.int64).min


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _width(greatest: np.ndarray) -> np.ndarray:
    return np.where(greatest < 1 << 8, 1, np.where(greatest < 1 << 16, 2, 4)).astype(np.uint8)


@dataclass
class Segment:
    """Documents by number: their ``keys`` and ``sizes`` in words.  Term ``t`` is
    in ``holders[t]`` of them; its blocks are ``heads[blocks[t]:blocks[t + 1]]``."""

    keys: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    blocks: np.ndarray
    heads: np.ndarray
    data: np.ndarray

    @classmethod
    def kinds(cls) -> dict[str, np.dtype]:
        kinds = ("<i8", "<u4", "<u8", "<u4", "<u4", HEAD, "u1")
        return {f.name: np.dtype(k) for f, k in zip(fields(cls), kinds, strict=True)}

    @classmethod
    def of(cls, keys: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> Segment:
        """The segment of documents whose words have ``hashes``, end to end."""
        document = np.repeat(np.arange(len(keys), dtype=np.uint32), sizes)
        order = np.argsort(hashes, kind="stable")
        term, document = hashes[order], document[order]
        new_term = np.append(True, term[1:] != term[:-1])[: len(term)]
        posting = np.flatnonzero(new_term | np.append(True, document[1:] != document[:-1])[: len(term)])
        count = np.diff(posting, append=len(term))
        lists = np.flatnonzero(new_term[posting])
        term, document = term[posting], document[posting]
        holders = np.diff(lists, append=len(term))
        n_blocks = -(-holders // BLOCK)
        starts = _spread(np.zeros(len(lists), np.int64), n_blocks) * BLOCK + np.repeat(lists, n_blocks)
        heads = np.zeros(len(starts), HEAD)
        data = np.empty(0, np.uint8)
        if len(starts):
            heads["length"] = length = np.diff(starts, append=len(term))
            heads["first"], heads["last"] = document[starts], document[starts + length - 1]
            heads["most"], heads["shortest"] = np.maximum.reduceat(count, starts), np.minimum.reduceat(sizes[document], starts)
            heads["wide"], heads["high"] = _width(heads["last"] - heads["first"]), _width(heads["most"])
            sizes_in_bytes = length * (heads["wide"].astype(np.int64) + heads["high"])
            heads["at"] = np.cumsum(sizes_in_bytes) - sizes_in_bytes
            data = np.zeros(int(sizes_in_bytes.sum()), np.uint8)
            for values, at, width in cls._planes(heads, (document - np.repeat(heads["first"], length), count)):
                for byte in range(4):
                    there = width > byte
                    data[at[there] + byte] = values[there].astype(np.int64) >> 8 * byte & 255
        return cls(keys, sizes, term[lists], holders, np.append(0, np.cumsum(n_blocks)), heads, data)

    @staticmethod
    def _planes(heads: np.ndarray, values: tuple[np.ndarray, np.ndarray]):
        """``values`` (documents, counts) of blocks, with the place and width in
        bytes of each: a block holds its documents, then its counts."""
        length = heads["length"].astype(np.int64)
        inside, at = _spread(np.zeros(len(heads), np.int64), length), heads["at"].astype(np.int64)
        for value, start, width in ((values[0], at, heads["wide"]), (values[1], at + length * heads["wide"], heads["high"])):
            wide = np.repeat(width, length)
            yield value, np.repeat(start, length) + inside * wide, wide

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and term counts of some blocks, decompressed."""
        heads = self.heads[blocks]
        out = tuple(np.zeros(int(heads["length"].sum()), np.int64) for _ in range(2))
        for value, at, width in self._planes(heads, out):
            for byte in range(int(width.max(initial=0))):
                there = width > byte
                value[there] |= self.data[at[there] + byte].astype(np.int64) << 8 * byte
        return out[0] + np.repeat(heads["first"], heads["length"]), out[1]


def index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The segments of ``docs``, one per row, written to the checkpoint folder.

    Terms are runs of digits, letters and non-ASCII characters with A-Z in lower
    case, told apart by 64-bit hashes.  Keys are integers.  Null and empty texts
    hold no term and are never found; repeated rows are documents of their own.
    """

    def invert(batches):
        held, n_words = [], 0
        for batch in batches:
            words = hash_words(batch.column(1), ALPHANUMERIC)
            held.append((np.asarray(batch.column(0)), words.hashes, np.diff(words.bounds)))
            n_words += len(words.hashes)
            if n_words >= SEGMENT_WORDS:
                yield row(held)
                held, n_words = [], 0
        if held:
            yield row(held)

    def row(held):
        keys, hashes, sizes = (np.concatenate(c) for c in zip(*held, strict=True))
        segment = Segment.of(keys[sizes > 0], hashes, sizes[sizes > 0])
        parts = [getattr(segment, c).astype(kind).tobytes() for c, kind in Segment.kinds().items()]
        totals = [pa.array([len(segment.keys)], pa.int64()), pa.array([len(hashes)], pa.int64())]
        return pa.RecordBatch.from_arrays([*totals, *(pa.array([p], pa.binary()) for p in parts)], ["n_docs", "n_words", *Segment.kinds()])

    schema = ", ".join(["n_docs long, n_words long", *(f"{c} binary" for c in Segment.kinds())])
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)), F.col(text).cast("string"))
    # Rows are large, so the writer looks at their size after each one.
    checks = {f"parquet.{unit}.size.row.check.min": "1" for unit in ("page", "block")}
    return stored(rows.mapInArrow(invert, schema), "index", **checks)


def _gain(count: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight: more for more occurrences, less in
    long documents."""
    return 1_000_000_000 * count // (1000 * count + 12 * spread)


@dataclass
class Query:
    """Distinct terms with their weights, and the best documents so far."""

    terms: np.ndarray
    weights: np.ndarray
    k: int
    keys: np.ndarray
    scores: np.ndarray

    @property
    def least(self) -> int:
        """The lowest score that may still enter; an equal one can, by its key."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        enter = scores >= self.least
        if enter.any():
            keys, scores = np.append(self.keys, keys[enter]), np.append(self.scores, scores[enter])
            best = np.lexsort((keys, -scores))[: self.k]
            self.keys, self.scores = keys[best], scores[best]

    def visit(self, segment: Segment, spread: np.ndarray, bounds: np.ndarray) -> None:
        """Adds the segment's best documents.  ``spread`` is the length norm of
        each document, ``bounds`` the greatest gain in each block."""
        at = np.searchsorted(segment.terms, self.terms)
        known = segment.terms[np.minimum(at, len(segment.terms) - 1)] == self.terms
        lists, weights = at[known], self.weights[known]
        spans = [slice(segment.blocks[t], segment.blocks[t + 1]) for t in lists]
        highest = np.array([w * bounds[s].max() for s, w in zip(spans, weights, strict=True)], np.int64)
        order = np.argsort(highest, kind="stable")
        reach = np.append(0, np.cumsum(highest[order]))
        first, last = segment.heads["first"], segment.heads["last"]
        for start in range(0, len(segment.keys), WINDOW):
            essential = int(np.searchsorted(reach[1:], self.least))
            if essential == len(order):
                return
            scores = np.zeros(min(WINDOW, len(segment.keys) - start), np.int64)
            for j in order[essential:]:
                span = spans[j]
                low = span.start + np.searchsorted(last[span], start)
                high = span.start + np.searchsorted(first[span], start + len(scores))
                document, count = segment.postings(np.arange(low, high))
                here = slice(*np.searchsorted(document, [start, start + len(scores)]))
                scores[document[here] - start] += weights[j] * _gain(count[here], spread[document[here]])
            found = np.flatnonzero(scores)
            scores, found = scores[found], found + start
            for n in range(essential - 1, -1, -1):
                span, weight = spans[order[n]], weights[order[n]]
                block = np.minimum(span.start + np.searchsorted(last[span], found), span.stop - 1)
                inside = (first[block] <= found) & (found <= last[block])
                stay = scores + np.where(inside, weight * bounds[block], 0) + reach[n] >= self.least
                found, scores, block, inside = found[stay], scores[stay], block[stay], inside[stay]
                if not len(found):
                    break
                document, count = segment.postings(np.unique(block[inside]))
                if len(document):
                    place = np.minimum(np.searchsorted(document, found), len(document) - 1)
                    hit = document[place] == found
                    scores[hit] += weight * _gain(count[place[hit]], spread[found[hit]])
            self.add(segment.keys[found], scores)


def search(index: DataFrame, queries: DataFrame, k: int = 20, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query, as ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score`` (above 0); equal scores by ascending doc_id.

    A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` and counts as
    often as the query holds it.  Queries are answered in blocks against all
    segments.  Repeated queries count once, different texts under one key are
    ranked each on its own, and queries or documents without terms, like empty
    tables, give no rows.
    """
    asked = queries.select(F.col(key).alias("item_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).distinct()
    blocks = -(-asked.count() // TOGETHER) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    answers = [_answer(index, asked.where(block == b).toArrow(), k) for b in range(blocks)]
    found = answers[0]
    for more in answers[1:]:
        found = found.union(more)
    best = top_k_per_group(found, ["item_id", "query"], [F.desc("score"), F.asc_nulls_first("doc_id")], k)
    return best.select("item_id", "rank", "doc_id", "score")


def _answer(index: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for one block of queries."""
    asked = asked.combine_chunks()
    words = hash_words(asked["text"].combine_chunks() if len(asked) else pa.array([], pa.string()), ALPHANUMERIC)
    wanted = np.unique(words.hashes)

    def holders(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column(0), batch.column(1), strict=True):
                terms, counts = np.frombuffer(terms.as_py(), "<u8"), np.frombuffer(counts.as_py(), "<u4")
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                    total += np.where(terms[at] == wanted, counts[at], 0)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["term", "n"])

    counts = index.select("terms", "holders").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n_docs, n_words = (int(x or 0) for x in index.agg(F.sum("n_docs"), F.sum("n_words")).first())
    held = np.zeros(len(wanted), np.int64)
    held[np.asarray(counts["term"])] = np.asarray(counts["n"])
    weight = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * held + 1))).astype(np.int64) * (held > 0)

    def find(batches):
        none, heaps = np.empty(0, np.int64), []
        for i in range(len(asked)):
            terms, times = np.unique(words.of(i), return_counts=True)
            weights = weight[np.searchsorted(wanted, terms)] * times
            heaps.append(Query(terms[weights > 0], weights[weights > 0], k, none, none))
        for batch in batches:
            for row in range(batch.num_rows):
                parts = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in Segment.kinds().items())
                segment = Segment(*parts)
                if not len(segment.terms):
                    continue
                norm = lambda sizes: 75 + 25 * sizes.astype(np.int64) * n_docs // n_words
                spread, bounds = norm(segment.sizes), _gain(segment.heads["most"].astype(np.int64), norm(segment.heads["shortest"]))
                for heap in heaps:
                    heap.visit(segment, spread, bounds)
        query = np.repeat(np.arange(len(heaps)), [len(h.keys) for h in heaps])
        keys, scores = (np.concatenate([none, *(getattr(h, c) for h in heaps)]) for c in ("keys", "scores"))
        yield pa.RecordBatch.from_arrays(
            [asked["item_id"].combine_chunks().take(pa.array(query)), pa.array(query), pa.array(keys, mask=keys == NO_KEY), pa.array(scores)],
            ["item_id", "query", "doc_id", "score"],
        )

    kind = index.sparkSession.createDataFrame(asked.slice(0, 0)).schema["item_id"].dataType.simpleString()
    return index.select(*Segment.kinds()).mapInArrow(find, f"item_id {kind}, query long, doc_id long, score long")


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find out where a
    benchmark has leaked into the corpus."""
    return search(index(documents(spark, tables_dir, "doc_id", "text")), read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
