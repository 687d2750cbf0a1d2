"""Byte-pair token ids of texts, with every distinct word encoded once.

Texts are split into words (letters, digits, punctuation or space, as a
pattern says), and words are shuffled instead of text: each part of the
documents sends its distinct words, packed by group, so that each distinct word
of the whole corpus is encoded by one task.  The ids are joined back to the
parts and put where the words stood.  A very frequent word costs one entry per
part.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import documents, stored_by

#: Contractions, then runs of letters, digits or other characters with the
#: space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a part of the documents, unless one text has more.
PART_BYTES = 8 << 20
#: Values looked up at a time, which bounds the memory of index arrays.
LOOKED_UP = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: one base64 token and its id
    per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=16)
def _members(kind: str) -> str:
    """The characters that tiktoken counts to a class such as ``\\p{L}``, as
    ranges.  Python's own tables may be of another Unicode version."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matcher = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    found = np.array([ord(c) for c in matcher.decode_bytes(matcher.encode_ordinary(every)).decode()])
    gaps = np.flatnonzero(np.diff(found) > 1)
    ranges = zip(found[np.append(0, gaps + 1)], found[np.append(gaps, len(found) - 1)], strict=True)
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in ranges)


def splitting(pattern: str = PATTERN) -> str:
    """``pattern`` for Python's ``re``, with tiktoken's character classes."""
    kinds = r"\\p\{\w+\}|\\s"
    inside = lambda m: re.sub(kinds, lambda k: _members(k[0]), m[0])
    pattern = re.sub(r"\[[^\]]*\]", inside, pattern.replace(r"\S", r"[^\s]"))
    return re.sub(rf"(\[[^\]]*\])|({kinds})", lambda m: m[1] or f"[{_members(m[2])}]", pattern)


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary ``values``, and where each starts in them (with the
    end added)."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def looked_up(entries: pa.Array, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``entries[picks]`` end to end, and where each value starts in
    them (with the end added)."""
    data, offsets = _buffers(entries)
    starts, sizes = offsets[:-1], np.diff(offsets)
    borders = np.append(0, np.cumsum(sizes[picks]))
    out = np.empty(borders[-1], np.uint8)
    for at in range(0, len(picks), LOOKED_UP):
        pick = picks[at : at + LOOKED_UP]
        begin, end = borders[at], borders[at + len(pick)]
        out[begin:end] = data[np.arange(end - begin) + np.repeat(starts[pick] - borders[at : at + len(pick)] + begin, sizes[pick])]
    return out, borders


def _joined(data: np.ndarray, borders: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per text, made of ``counts`` looked-up values each."""
    ends = borders[np.append(0, np.cumsum(counts))].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())


def _squeezed(*parts: bytes) -> bytes:
    data = b"".join(parts)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _opened(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"), np.uint8)


def _planes(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on, which compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: np.ndarray) -> np.ndarray:
    return planes.reshape(4, -1).T.copy().view("<u4").ravel()


def _packed(values: list[bytes]) -> bytes:
    return _squeezed(len(values).to_bytes(4, "little"), _planes(np.array([len(v) for v in values], np.uint32)), *values)


def _unpacked(packed: bytes) -> pa.Array:
    data = _opened(packed)
    n = int(data[:4].view("<u4")[0])
    ends = np.append(0, np.cumsum(_numbers(data[4 : 4 + 4 * n]), dtype=np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(data[4 + 4 * n :])])


def _parts(batches):
    for batch in batches:
        size = np.cumsum(pa.compute.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // PART_BYTES)) + 1):
            if len(rows):
                yield batch.slice(rows[0], len(rows))


def _split(pattern: str, groups: int):
    """Turns each part of the documents into one row: the numbers of its words in
    text order, and its distinct words by number, packed by group."""

    def split(batches):
        words_of = re.compile(pattern).findall
        for n, batch in enumerate(_parts(batches)):
            numbers = defaultdict(itertools.count().__next__)
            places = [np.fromiter(map(numbers.__getitem__, words_of(t.as_py() or "")), np.uint32) for t in batch.column(1)]
            words = [w.encode() for w in numbers]
            group = np.fromiter(map(crc32, words), np.uint32) % groups
            order = np.argsort(group, kind="stable")
            borders = np.searchsorted(group[order], np.arange(groups + 1))
            packed = [_packed([words[i] for i in order[a:b]]) if b > a else None for a, b in itertools.pairwise(borders)]
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([TaskContext.get().partitionId() << 32 | n]),
                    whole(batch.column(0)),
                    whole(pa.array([len(p) for p in places], pa.int64())),
                    pa.array([_squeezed(_planes(np.concatenate(places)))], pa.binary()),
                    pa.array([_squeezed(_planes(group))], pa.binary()),
                    whole(pa.array(packed, pa.binary())),
                ],
                ["part", "keys", "counts", "places", "groups", "words"],
            )

    return split


def _encode_words(ranks: dict[bytes, int]):
    """Encodes each distinct word of a group once, for all parts that have it;
    rows of a group come one after another."""

    def encode(batches):
        # The pattern takes any text as one word, which is then merged as a whole.
        whole = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        last, known = None, {}
        for batch in batches:
            tokens = []
            for group, words in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                if group != last:
                    last, known = group, {}
                words = _unpacked(words.as_py()).cast(pa.large_string()).to_pylist()
                for word in set(words) - known.keys():
                    known[word] = np.array(whole.encode_ordinary(word), "<u4").tobytes()
                tokens.append(_packed([known[w] for w in words]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.binary())], ["group", "part", "tokens"])

    return encode


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``tokens`` (little-endian unsigned 32-bit ids) of every
    row of ``docs``, equal to tiktoken's without special tokens.

    ``ranks`` holds every single byte.  A null text is empty, and an empty text
    has empty ``tokens``.  Rows are independent: repeated rows and null keys
    come back as often as they are there.  Other columns are ignored, and an
    empty table gives an empty result.  Words are dealt by checksum to as many
    groups as the session has shuffle partitions, and a task holds the distinct
    words of one group at a time.
    """
    kind, groups = docs.schema[key].dataType.simpleString(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"part long, keys array<{kind}>, counts array<long>, places binary, groups binary, words array<binary>"
    parts = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(_split(splitting(pattern), groups), schema)
    parts = stored_by(parts, "part", groups, "words", **{"parquet.block.size.row.check.min": "1"})
    words = parts.select(F.posexplode("words").alias("group", "words"), "part").where("words is not null").select("group", "part", "words")
    dealt = words.repartition(groups, "group").sortWithinPartitions("group")
    encoded = dealt.mapInArrow(_encode_words(ranks), "group int, part long, tokens binary")

    def reassemble(part: pa.Table, encoded: pa.Table) -> pa.Table:
        row = {c: part[c].combine_chunks() for c in ("keys", "counts", "places", "groups")}
        groups, places = (_numbers(_opened(row[c][0].as_py())) for c in ("groups", "places"))
        entry = np.empty(len(groups), np.uint32)
        entry[np.argsort(groups, kind="stable")] = np.arange(len(groups))
        entries = pa.concat_arrays([pa.array([], pa.large_binary()), *(_unpacked(t.as_py()) for t in encoded.sort_by("group")["tokens"])])
        tokens = _joined(*looked_up(entries, entry[places]), np.asarray(row["counts"].flatten()))
        return pa.Table.from_arrays([row["keys"].flatten(), tokens], ["doc_id", "tokens"])

    texts = parts.select(F.col("part").alias("own_part"), "keys", "counts", "places", "groups")
    grouped = texts.groupBy("own_part").cogroup(encoded.groupBy("part"))
    return grouped.applyInArrow(reassemble, f"doc_id {kind}, tokens binary")


def decode(tokens: str, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``tokens`` stand for: each id is looked up in the table of
    token bytes, which every task gets (it is as small as the vocabulary).
    Bytes need not be valid UTF-8 if ids were cut.  Null stays null."""
    entries = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        entries[rank] = token

    @F.arrow_udf("binary")
    def join_bytes(column: pa.Array) -> pa.Array:
        data, ends = _buffers(column.fill_null(b""))
        ids = data[ends[0] : ends[-1]].view("<u4")
        return _joined(*looked_up(pa.array(entries, pa.binary()), ids), np.diff(ends) // 4)

    return F.when(F.col(tokens).isNotNull(), join_bytes(tokens))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the
    text decoded from them."""
    ranks = read_ranks(default_ranks())
    return encode(documents(spark, tables_dir, "doc_id", "text"), ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(decode("tokens", ranks), 256).alias("decoded_sha256"),
    )
