"""Exact deduplication with a cuckoo-filter index of live digests.

Digests are dealt into buckets; each task runs one bucket at a time through
an index that answers "seen before?" from short fingerprints, verifies every
hit against the full digest kept with it, and supports deletion, so the same
index also maintains a corpus that gains and loses documents.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import documents, stored

BUCKETS = 4096
#: Distinct digests that a task gathers before it passes counts on.
FLUSH = 200_000


class CuckooIndex:
    """A cuckoo filter whose slots also hold the key and its value.

    A key has two possible buckets of four slots, found from its fingerprint
    alone.  ``get`` compares fingerprints first and verifies the key only on
    a hit; ``put`` displaces slots when both buckets are full, and when too
    many moves are needed the table doubles and is refilled from the stored
    keys.  Keys are well-mixed bytes such as digests.
    """

    SLOTS, MOVES = 4, 200

    def __init__(self, size: int = 64):
        self._random = random.Random(7)
        self._clear(size)

    def _clear(self, size: int) -> None:
        self.size, self.count = size, 0
        self._prints = [[] for _ in range(size)]
        self._entries = [[] for _ in range(size)]

    def __len__(self) -> int:
        return self.count

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") + 1
        one = int.from_bytes(key[2:10], "little") & (self.size - 1)
        return mark, one, self._other(one, mark)

    def _other(self, place: int, mark: int) -> int:
        return (place ^ (mark * 0x5BD1E995)) & (self.size - 1)

    def _find(self, key: bytes):
        mark, one, two = self._places(key)
        for place in (one, two):
            prints = self._prints[place]
            if mark in prints:
                for slot, entry in enumerate(self._entries[place]):
                    if entry[0] == key:
                        return place, slot
        return None

    def get(self, key: bytes):
        """The value stored for ``key``, or None."""
        found = self._find(key)
        return self._entries[found[0]][found[1]][1] if found else None

    def put(self, key: bytes, value) -> None:
        """Stores ``value`` (not None) for ``key``, replacing any before."""
        found = self._find(key)
        if found:
            self._entries[found[0]][found[1]] = (key, value)
        else:
            self._insert((key, value))

    def delete(self, key: bytes) -> bool:
        """Removes ``key``; says whether it was there."""
        found = self._find(key)
        if found:
            place, slot = found
            del self._prints[place][slot], self._entries[place][slot]
            self.count -= 1
        return bool(found)

    def _insert(self, entry) -> None:
        mark, one, two = self._places(entry[0])
        place = one if len(self._prints[one]) <= len(self._prints[two]) else two
        for _ in range(self.MOVES):
            if len(self._prints[place]) < self.SLOTS:
                self._prints[place].append(mark)
                self._entries[place].append(entry)
                self.count += 1
                return
            slot = self._random.randrange(self.SLOTS)
            self._prints[place][slot], mark = mark, self._prints[place][slot]
            self._entries[place][slot], entry = entry, self._entries[place][slot]
            place = self._other(place, mark)
        kept = [*self.items(), entry]
        self._clear(self.size * 2)
        for each in kept:
            self._insert(each)

    def items(self):
        return [entry for bucket in self._entries for entry in bucket]


def normalised(text: Column | str) -> Column:
    """``text`` with every run of white space (space, tab to carriage return)
    as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge(batches, flush: int | None):
    """Counts and least ids per digest, for rows (bucket, digest, id, copies)
    that arrive with a bucket's rows together, or in any order if ``flush``
    bounds what is gathered before it is passed on."""
    index, at = CuckooIndex(), None

    def found():
        rows = index.items()
        keys, values = [k for k, _ in rows], [v for _, v in rows]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([v[2] for v in values], pa.int32()),
                pa.array(keys, pa.binary()),
                pa.array([v[0] for v in values], kind),
                pa.array([v[1] for v in values], pa.int64()),
            ],
            ["bucket", "digest", "keep_id", "copies"],
        )

    for batch in batches:
        kind = batch.column(2).type
        for bucket, digest, key, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if len(index) and (bucket != at if flush is None else len(index) >= flush):
                yield found()
                index = CuckooIndex()
            at = bucket
            seen = index.get(digest)
            if seen is None:
                index.put(digest, (key, copies, bucket))
            else:
                least = min((x for x in (seen[0], key) if x is not None), default=None)
                index.put(digest, (least, seen[1] + copies, bucket))
    if len(index):
        yield found()


def copy_groups(digests: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row per distinct ``digest`` of rows (doc_id, digest): ``keep_id``,
    its least doc_id (null ids come last), and ``copies``, its rows.

    Copies are counted where they are read, so a digest that a third of all
    rows share reaches its bucket as one row per task."""
    kind = digests.schema["doc_id"].dataType.simpleString()
    schema = f"bucket int, digest binary, keep_id {kind}, copies long"
    rows = digests.select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"), "digest", "doc_id", F.lit(1).cast("long").alias("copies")
    )
    partial = rows.mapInArrow(lambda batches: _merge(batches, FLUSH), schema)
    dealt = partial.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(lambda batches: _merge(batches, None), schema).select("digest", "keep_id", "copies")


def update_live(live: DataFrame, added: DataFrame, removed: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The index of live digests after documents were added and removed.

    ``live`` has (digest, copies); ``added`` and ``removed`` have ``digest``,
    one row per document.  A digest leaves the index with its last copy;
    removing one that is not there changes nothing."""

    def apply(batches):
        index, at = CuckooIndex(), None
        for batch in batches:
            for bucket, step, digest, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != at and len(index):
                    yield pa.RecordBatch.from_pylist([{"digest": k, "copies": v} for k, v in index.items()])
                    index = CuckooIndex()
                at = bucket
                left = (index.get(digest) or 0) + (copies if step == 0 else -copies)
                if left > 0:
                    index.put(digest, left)
                else:
                    index.delete(digest)
        if len(index):
            yield pa.RecordBatch.from_pylist([{"digest": k, "copies": v} for k, v in index.items()])

    def changes(df, step):
        return df.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).select(F.lit(step).alias("step"), "digest", "copies")

    rows = live.select(F.lit(0).alias("step"), "digest", F.col("copies").cast("long")).union(changes(added, 0)).union(changes(removed, 1))
    dealt = rows.select(F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"), "step", "digest", "copies")
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "step").mapInArrow(apply, "digest binary, copies long")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` (SHA-256 of the normalised
    text), ``keep_id`` (least doc_id of the equal texts), ``group_size``.

    Null and empty texts are equal.  Every row counts as a copy, repeated rows
    and rows with a null id too; a group without any id keeps a null one.
    Other columns are ignored and an empty table gives an empty result."""
    digests = stored(docs.select(F.col(key).alias("doc_id"), F.unhex(F.sha2(normalised(text), 256)).alias("digest")), "digests")
    repeated = copy_groups(digests).where("copies > 1")
    return digests.join(repeated, "digest", "left").select(
        "doc_id", "digest", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) with one row of each group of equal
    texts, the one with the least doc_id; of rows equal in both, any one.
    Different texts under one doc_id are judged each on its own."""
    kept = exact_copies(docs).where("doc_id <=> keep_id")
    once = kept.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.count(F.lit(1)).alias("_rows"))
    marked = docs.withColumn("_own", F.unhex(F.sha2(normalised("text"), 256)))
    found = marked.join(once, marked["doc_id"].eqNullSafe(once["_id"]) & (F.col("_own") == F.col("_digest")))
    several = found.where("_rows > 1").dropDuplicates(["_id", "_digest"])
    return found.where("_rows = 1").select(docs.columns).union(several.select(docs.columns))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the equal document that stays, the size of its group
    and the digest that makes them equal."""
    return exact_copies(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


FIND_EXACT_COPIES_SQL = r"""
with t as (
  select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as n from documents
)
select doc_id,
       min(doc_id) over (partition by n) as keep_id,
       count(*) over (partition by n) as group_size,
       doc_id = min(doc_id) over (partition by n) as kept,
       sha256(n) as text_sha256
from t
"""
