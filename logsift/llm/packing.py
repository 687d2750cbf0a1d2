"""Packing documents into fixed-length training sequences.

Documents are tokenised, cut into pieces of at most one sequence, and placed
so that sequences are filled exactly wherever the lengths allow it.  Planning
needs only how many pieces there are of each length, at most ``capacity``
numbers, so it costs the same for a thousand documents and for a trillion;
the pieces themselves are numbered and placed on the executors.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.store import documents, stored

CAPACITY = 2048
#: Pieces of one length ranked by one task.
RANKED_TOGETHER = 1_000_000


@lru_cache(maxsize=2)
def encoder(path: str):
    """A function from a text to its token ids (numpy, unsigned 32-bit).

    ``path`` is a byte-level BPE vocabulary in the ``tokenizers`` format.
    Where its merges are in id order, tiktoken gives the same ids about five
    times faster and is used; otherwise ``tokenizers`` itself.  Strings that
    look like special tokens are ordinary text."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
    pairs = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    ids = [vocab[p] for p in pairs]
    plain = (spec.get("normalizer") is None, (spec.get("pre_tokenizer") or {}).get("type") == "ByteLevel")
    if all(plain) and not spec["pre_tokenizer"].get("add_prefix_space") and ids == sorted(ids):
        import tiktoken

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in special}
        pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        fast = tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        return lambda text: fast.encode_to_numpy(text, disallowed_special=())
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True
    return lambda text: np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every document, each closed by ``end_id``, in pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids).
    Only documents longer than ``capacity`` are cut: into full pieces, with
    the remainder first.  A null text is empty and gives one piece holding
    ``end_id``.  Rows are independent, so repeated rows and null keys pass
    through; other columns are ignored.
    """

    def cut(batches):
        encode = encoder(vocabulary)
        for batch in batches:
            end = np.array([end_id], np.uint32)
            ids = [part for t in batch.column(1) for part in (encode(t.as_py() or ""), end)]
            if not ids:
                continue
            total = np.array([len(x) for x in ids]).reshape(-1, 2).sum(1)
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = total - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[doc], capacity)
            borders = np.concatenate([[0], np.cumsum(length)]).astype(np.int64) * 4
            data = np.concatenate(ids).astype("<u4")
            tokens = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(doc), [None, pa.py_buffer(borders), pa.py_buffer(data)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    tokens.cast(pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "tokens"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, tokens binary"
    )


def _pair(gap: int, free: np.ndarray) -> tuple[int, ...]:
    """Two available lengths that sum to ``gap``, the most unequal first."""
    short = np.arange(1, gap // 2 + 1)
    fits = (free[short] > 0) & (free[gap - short] > 0)
    if gap % 2 == 0 and gap:
        fits[-1] = free[gap // 2] > 1
    found = int(fits.argmax()) if len(fits) else 0
    return (found + 1, gap - found - 1) if len(fits) and fits[found] else ()


def complement(gap: int, free: np.ndarray) -> tuple[int, ...]:
    """One, two or three available lengths that sum exactly to ``gap``."""
    if free[gap] > 0:
        return (gap,)
    if pair := _pair(gap, free):
        return pair
    for third in np.flatnonzero(free[:gap])[::-1]:
        free[third] -= 1
        pair = _pair(gap - int(third), free)
        free[third] += 1
        if pair:
            return (*pair, int(third))
    return ()


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Which pieces share a sequence, given how many there are per length.

    Takes the longest piece left, fills its gap exactly with one, two or
    three others if any fit, else adds the longest that fits and tries again.
    The same combination is used as often as the counts allow.  Returns runs:
    pieces of ``length`` with ranks from ``rank`` on go ``each`` to a sequence,
    from ``sequence`` on, at ``offset``.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    used, sequences, runs = np.zeros(capacity + 1, np.int64), 0, []
    while free.any():
        gap, chosen, left = capacity, {}, free.copy()
        while gap:
            fill = complement(gap, left) if chosen else ()
            fitting = np.flatnonzero(left[: gap + 1])
            for length in fill or fitting[-1:].tolist():
                chosen[length] = chosen.get(length, 0) + 1
                left[length] -= 1
                gap -= length
            if not len(fitting):
                break
        times = min(int(free[x]) // k for x, k in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            runs.append((length, int(used[length]), each, sequences, offset))
            offset += length * each
            used[length] += each * times
            free[length] -= each * times
        sequences += times
    return pd.DataFrame(runs, columns=["length", "rank", "each", "sequence", "offset"]).astype("int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed gaplessly from 0.

    ``length`` must be from 1 to ``capacity``.  Pieces of one length are
    interchangeable; they are numbered by ``order``, in salted groups when a
    length is very common, and looked up in the plan.  Repeated rows are
    placed separately.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    runs = plan(counts, capacity).sort_values(["length", "rank"])
    shift = 1 << 44
    firsts = (runs["length"] * shift + runs["rank"]).to_numpy()
    rank, each, sequence, offset = (runs[c].to_numpy() for c in ("rank", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(firsts, length.to_numpy() * shift + number.to_numpy(), "right") - 1
        turn = number.to_numpy() - rank[run]
        return pd.DataFrame(
            {
                "sequence_id": sequence[run] + turn // each[run],
                "offset": offset[run] + turn % each[run] * length.to_numpy(),
            }
        )

    salts = spark.createDataFrame(
        [(x, n // RANKED_TOGETHER + 1) for x, n in counts.items()], "_length long, _salts long"
    )
    salted = pieces.join(F.broadcast(salts), F.col("length") == F.col("_length")).withColumn(
        "_salt", F.pmod(F.xxhash64(*order), "_salts")
    )
    before = Window.partitionBy("_l").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        salted.groupBy(F.col("length").alias("_l"), F.col("_salt").alias("_s"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_l", "_s", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1
    numbered = salted.withColumn("_within", within).join(
        groups, (F.col("length") == F.col("_l")) & (F.col("_salt") == F.col("_s"))
    )
    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_within")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``tokens`` (ids end to
    end), and the ``doc_ids`` in them by offset.  A sequence holds at most
    ``capacity`` tokens, so its group is bounded."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["tokens"])).alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


def tokens_crc32(tokens: Column | str) -> Column:
    """CRC-32 of a piece's ids as little-endian unsigned 32-bit numbers."""
    return F.crc32(tokens)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document sits in the training sequences, with
    a checksum of its token ids."""
    pieces = token_pieces(documents(spark, tables_dir, "doc_id", "text"), default_vocabulary())
    return pack(pieces.select("doc_id", "piece", "start", "length", tokens_crc32("tokens").alias("ids_crc32")))
