"""Token ids against the tokenizer library itself.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import tiktoken

from logsift.llm import byte_pairs

ODD = ["it's 't' '' 's x", " \n\n y\t", "a" * 3000, "日本語 ١٢ é", None, "", "one two", "one two"]


def _rows(spark, texts):
    return spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    texts = [*ODD, every, "".join(rng.choices(" \n\t　a1'.sé日", k=30_000)), "<|endoftext|>"]
    encoded = byte_pairs.encode(_rows(spark, texts), ranks)
    got = encoded.select("doc_id", "tokens", byte_pairs.decode("tokens", ranks).alias("text")).collect()
    want = [(i // 2, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in enumerate(texts)]
    assert Counter((r.doc_id, bytes(r.tokens), bytes(r.text)) for r in got) == Counter(want)


def test_empty_tables_and_missing_tokens(spark):
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    assert byte_pairs.encode(_rows(spark, ODD).limit(0), ranks).count() == 0
    tokens = spark.createDataFrame([(None,), (bytearray(b""),)], "tokens binary")
    assert [r[0] for r in tokens.select(byte_pairs.decode("tokens", ranks)).collect()] == [None, b""]
