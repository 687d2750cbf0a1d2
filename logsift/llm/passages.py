"""Passages that documents share, by chaining and aligning common word runs.

A seed is two short word runs near each other, with or without a word between
them, so it survives edits and yet is rarely shared by chance.  Each document's
seeds are joined with the first document that has them.  Seeds that follow each
other in both documents are chained, and the words around them are aligned,
changed, inserted and missing words included, to find where the passage begins
and ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.packed import packed, unpacked
from logsift.llm.runs import runs
from logsift.llm.store import documents, stored
from logsift.llm.words import Words, hash_words, mixed, shingles

#: Words in each run of a seed.  Where one word in five differs, unchanged runs
#: have four words.
RUN = 4
#: One seed is kept of so many, by its hash, so equal seeds are kept alike.
KEPT = 2
PASSAGE = 50
#: Share of a passage's words that must agree in order.
AGREEMENT = 0.8
#: Cost per word that a chain skips in either document; a seed gains ``GAIN``.
SKIP, GAIN = 0.05, 5
#: What a differing word costs where a passage's ends are chosen.
EDIT = 3
#: Differing words in a row, in either document, that a passage can bridge.
BRIDGE = 12
#: Words around a chain that are aligned.
MARGIN = 300
#: Texts whose seeds are found at a time, which bounds a task's memory.
TOGETHER = 1000
#: Buckets of seeds per shuffle partition; one bucket is joined in memory.
BUCKETS = 16
#: Joined seeds handed on at a time.
JOINED = 100_000


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of each seed that is kept."""
    grams = shingles(words, RUN)
    count = np.diff(grams.bounds)
    owner = np.repeat(np.arange(len(count)), count)
    found = []
    for apart in (RUN, RUN + 1):
        here = np.flatnonzero(owner[apart:] == owner[:-apart])
        both = mixed(grams.hashes[here] * np.uint64(3) + grams.hashes[here + apart])
        kept = both % np.uint64(KEPT) == 0
        # 48 bits tell seeds apart and take less room when they are dealt out.
        found.append((both[kept] >> np.uint64(16), here[kept]))
    both, here = (np.concatenate(x) for x in zip(*found, strict=True))
    return both, owner[here], here - grams.bounds[owner[here]]


def chains(own: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
    """Indices of matches, in chains that ascend in both documents.

    ``own`` and ``source`` are the places of each match, by ascending ``own``.
    A match's score is its gain plus the best predecessor's score less the
    words skipped; as the cost is linear, the best predecessor is a maximum
    over lower source places, which a Fenwick tree answers."""
    n = len(own)
    rank = np.unique(source, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    tree, score, before = [(-np.inf, -1)] * size, np.zeros(n), np.full(n, -1)
    reach = SKIP * (own + source)
    for i in range(n):
        at, best = int(rank[i]) - 1, (-np.inf, -1)
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - reach[i]
        score[i] = GAIN + max(gain, 0)
        before[i] = best[1] if gain > 0 else -1
        entry, at = (score[i] + reach[i], i), int(rank[i])
        while at < size:
            tree[at] = max(tree[at], entry)
            at += at & -at
    free, found = np.ones(n, bool), []
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = before[i]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def _ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where a passage that begins with both word sequences may end: rows of
    words in ``a``, words in ``b`` and words in agreement."""
    at, there, agreed, found = 0, 0, 0, [(0, 0, 0)]
    while True:
        n = min(len(a) - at, len(b) - there)
        same = 0
        while same < n:
            differ = a[at + same : at + min(same + 64, n)] != b[there + same : there + min(same + 64, n)]
            first = int(differ.argmax())
            if differ[first]:
                same += first
                break
            same += len(differ)
        at, there, agreed = at + same, there + same, agreed + same
        found.append((at, there, agreed))
        x, y = a[at : at + BRIDGE + 2], b[there : there + BRIDGE + 2]
        equal = x[:, None] == y
        # The nearest place where two words in a row agree again, three if possible.
        pairs = equal[:-1, :-1] & equal[1:, 1:]
        triples = pairs[:-1, :-1] & pairs[1:, 1:]
        i, j = np.nonzero(triples if triples.any() else pairs)
        alone = np.flatnonzero(np.diagonal(equal))
        if not len(i):
            return np.array(found + [(at + k + 1, there + k + 1, agreed + n + 1) for n, k in enumerate(alone.tolist())])
        best = int((np.maximum(i, j) * 2 + np.abs(i - j)).argmin())
        i, j = int(i[best]), int(j[best])
        if i == j:
            agreed += int((alone < i).sum())
        at, there = at + i, there + j


def align(
    a: np.ndarray, b: np.ndarray, own: np.ndarray, source: np.ndarray, passage: int = PASSAGE, agreement: float = AGREEMENT
) -> list[tuple[int, int, int, int, int]]:
    """Passages through a chain of seeds at ``own`` in ``a`` and ``source`` in
    ``b``: first and last+1 word in ``a`` and in ``b``, and the words in
    agreement.  Of the ends that make a passage long and alike enough, those
    with the most agreeing and fewest differing words count."""
    found, done = [], 0
    for x, y in zip(own.tolist(), source.tolist(), strict=True):
        if x < done:
            continue
        ahead, back = _ends(a[x:], b[y:]), _ends(a[:x][::-1], b[:y][::-1])
        done = x + int(ahead[-1, 0])
        n_a, n_b, agreed = (ahead[:, None] + back).transpose(2, 0, 1)
        longer = np.maximum(n_a, n_b)
        score = np.where((n_a >= passage) & (agreed >= agreement * longer), agreed - EDIT * (longer - agreed), -np.inf)
        i, j = np.unravel_index(score.argmax(), score.shape)
        if score[i, j] > -np.inf:
            found.append((x - int(back[j, 0]), x + int(ahead[i, 0]), y - int(back[j, 1]), y + int(ahead[i, 1]), int(agreed[i, j])))
            done = found[-1][1]
    return found


SHARED = "doc_id long, version int, source_id long, source_version int, place int, source_place int"
CHAINS = "doc_id long, version int, source_id long, source_version int, own array<int>, source array<int>"


def _first_holders(batches):
    """Each seed of a document beside the same seed in the first document that
    has it, for rows (bucket, seeds) in order of bucket; a bucket has all places
    of its seeds."""

    def joined(parts):
        seed, doc, version, place = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(seed)
        same = seed[order[1:]] == seed[order[:-1]]
        shared = order[np.append(same, False) | np.append(False, same)]
        shared = shared[np.lexsort([c[shared] for c in (place, version, doc, seed)])]
        new = np.append(True, np.diff(seed[shared]) != 0)[: len(shared)]
        first = shared[np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
        later = doc[shared] != doc[first]
        at, source = shared[later], first[later]
        for i in range(0, len(at), JOINED):
            x, y = at[i : i + JOINED], source[i : i + JOINED]
            out = [doc[x], version[x], doc[y], version[y], place[x], place[y]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], [f.split()[0] for f in SHARED.split(", ")])

    last, parts = None, []
    for batch in batches:
        for bucket, seeds in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if bucket != last and parts:
                yield from joined(parts)
                parts = []
            last = bucket
            seed, doc, version, place = unpacked(seeds.as_py(), "<u8", "<i8", "<i4", "<i4")
            parts.append((seed, np.cumsum(doc), version, place))
    if parts:
        yield from joined(parts)


def _chain(batches):
    """Chains of the seeds that each pair of texts shares."""
    for group in runs(batches, 2):
        doc, version, source, other, own, there = (np.asarray(c.combine_chunks()) for c in group.columns)
        borders = np.flatnonzero((np.diff(source) != 0) | (np.diff(other) != 0)) + 1
        rows = []
        for at, end in zip([0, *borders], [*borders, len(source)], strict=True):
            x, y = own[at:end], there[at:end]
            # Where a text repeats itself, as in "a b a b", many of its places match
            # one in the source; one in each stretch of half a passage will do.
            once = np.sort(np.unique(y.astype(np.int64) << 32 | x // (PASSAGE // 2), return_index=True)[1])
            x, y = x[once], y[once]
            # Of close seeds at one distance, the first and the last stand for all.
            on = (np.diff(x - y) == 0) & (np.diff(x) < PASSAGE)
            ends = ~(np.append(False, on) & np.append(on, False))
            x, y = x[ends], y[ends]
            for chain in chains(x, y):
                rows.append((doc[0], version[0], source[at], other[at], x[chain], y[chain]))
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [f.split()[0] for f in CHAINS.split(", ")]
        )


def _aligned(passage: int, agreement: float):
    names = ["doc_id", "first_word", "n_words", "source_id", "source_first_word", "source_n_words", "agreeing_words"]

    def run(batches):
        for batch in batches:
            out = []
            for doc, source, own, there, a_from, b_from, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16)
                for a0, a1, b0, b1, agreed in align(a, b, np.array(own) - a_from, np.array(there) - b_from, passage, agreement):
                    out.append((doc, a0 + a_from, a1 - a0, source, b0 + b_from, b1 - b0, agreed))
            out = sorted(set(out))
            columns = list(zip(*out, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(map(int, c)), pa.int64()) for c in columns], names)

    return run


def repeated_passages(
    docs: DataFrame, passage: int = PASSAGE, agreement: float = AGREEMENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Passages of at least ``passage`` words that a document repeats from one
    with a lower doc_id: where each stands in both, in words from 0, and how
    many words agree.

    Each document is compared with the first document that has a seed, so a
    passage in thousands of documents gives one row for each but the first, not
    one per pair.  Overlapping rows may name different sources.  Where a text
    repeats itself, rows may leave out its last words, under half a passage.  Keys are
    integers; rows without one, null texts and texts under ``passage`` words
    give nothing.  Repeats within one document are not reported, so neither
    are repeated rows; different texts under one doc_id are compared with other
    documents each on its own.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id is not null and text is not null")
    # Different texts under one doc_id are told apart by their hash, which is left
    # out where no doc_id repeats, as it would travel with every seed.
    repeated = rows.groupBy("doc_id").count().where("count > 1").limit(1).count()
    rows = rows.select("doc_id", F.hash("text").alias("version") if repeated else F.lit(0).alias("version"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (partitions * BUCKETS - 1).bit_length()

    def sow(batches):
        for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, b.num_rows, TOGETHER)):
            seed, owner, place = seeds(hash_words(batch.column(2)))
            bucket, doc, version = seed & np.uint64((1 << bits) - 1), np.asarray(batch.column(0))[owner], np.asarray(batch.column(1))[owner]
            order = np.lexsort((place, doc, bucket))
            borders = np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[:1]] + np.uint64(1)))
            # The bucket gives a seed's low bits, and a document follows the one before.
            parts = [
                packed(seed[at] >> np.uint64(bits), np.diff(doc[at], prepend=0), version[at].astype("<i4"), place[at].astype("<i4"))
                for at in np.split(order, borders[1:]) if len(at)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order[borders]].astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "seeds"])

    def codes(batches):
        for batch in batches:
            words = hash_words(batch.column(2))
            data = words.hashes.astype(np.uint16)
            offsets = (words.bounds * 2).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])],
                ["doc_id", "version", "words"],
            )

    sown = rows.mapInArrow(sow, "bucket int, seeds binary").repartition(partitions, "bucket").sortWithinPartitions("bucket")
    pairs = ["doc_id", "version", "source_id", "source_version"]
    dealt = sown.mapInArrow(_first_holders, SHARED).repartition("doc_id", "version").sortWithinPartitions(*pairs, "place", "source_place")
    chained = stored(dealt.mapInArrow(_chain, CHAINS), "chains")

    coded = rows.mapInArrow(codes, "doc_id long, version int, words binary").dropDuplicates(["doc_id", "version"])
    around = lambda places, words, low: F.substring(words, low * 2 + 1, (F.element_at(places, -1) - low + MARGIN) * 2)
    low = lambda places: F.greatest(F.element_at(places, 1) - MARGIN, F.lit(0))
    sides = chained.join(coded, ["doc_id", "version"]).select(
        "doc_id", "source_id", "source_version", "own", "source", low("own").alias("own_from"), low("source").alias("source_from"),
        around(F.col("own"), F.col("words"), low("own")).alias("a"),
    )
    there = coded.select(F.col("doc_id").alias("source_id"), F.col("version").alias("source_version"), "words")
    both = sides.join(there, ["source_id", "source_version"]).select(
        "doc_id", "source_id", "own", "source", "own_from", "source_from", "a", around(F.col("source"), F.col("words"), F.col("source_from")).alias("b")
    )
    return both.mapInArrow(
        _aligned(passage, agreement),
        "doc_id long, first_word long, n_words long, source_id long, source_first_word long, source_n_words long, agreeing_words long",
    )


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(documents(spark, tables_dir, "doc_id", "text"))
