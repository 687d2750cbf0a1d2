"""License scanning with a positional index of rare words.

Every notice is indexed by its rarest words and their positions in it.  A
text is read once; where it has such words at the right distance from each
other, the whole notice is compared at that place, and it counts if enough of
its words stand there and its key phrase does so completely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import documents
from logsift.llm.words import ALPHANUMERIC, hash_words


@dataclass(frozen=True)
class Notice:
    """Words that mark a licence.  ``key`` must stand in full, and of all words
    a share of at least ``least``."""

    label: str
    words: str
    key: str
    least: float = 0.8
    base: bool = False


def phrase(label: str, words: str) -> Notice:
    return Notice(label, words, words, 1.0, True)


#: Phrases that name a licence, and notices by which works are licensed.
NOTICES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3", "gnu general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    Notice("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
#: Rare words per notice that are looked up.
PROBES = 3


def _hashes(words: str) -> np.ndarray:
    return hash_words(pa.array([words]), ALPHANUMERIC).hashes


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> dict[int, float]:
    """Inverse document frequency, over all texts, of every word of the notices."""
    words = np.unique(np.concatenate([_hashes(n.words) for n in notices]))

    def count(batches):
        found, n = np.zeros(len(words) + 1, np.int64), 0
        for batch in batches:
            seen = hash_words(batch.column(0), ALPHANUMERIC)
            place = np.searchsorted(words, seen.hashes)
            hit = np.flatnonzero(np.append(words, 0)[place] == seen.hashes)
            owner = np.searchsorted(seen.bounds, hit, "right")
            once = np.unique(owner * (len(words) + 1) + place[hit]) % (len(words) + 1)
            found += np.bincount(once, minlength=len(found))
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(words))), pa.array([n, *found[:-1]])], ["place", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n"))
    totals = dict(map(tuple, counted.collect()))
    n = totals.get(-1, 0)
    return {int(w): float(np.log((n + 1) / (totals.get(i, 0) + 1))) for i, w in enumerate(words)}


def matches(texts: pa.Array, notices: tuple[Notice, ...], rarity: dict[int, float]):
    """Words of the texts, and per notice found: text, notice, first word in
    the text and share of its words that stand there."""
    seen = hash_words(texts, ALPHANUMERIC)
    parts = [_hashes(n.words) for n in notices]
    probes = [sorted(range(len(p)), key=lambda i, p=p: (-rarity[int(p[i])], i))[:PROBES] for p in parts]
    wanted = np.unique([p[i] for p, at in zip(parts, probes, strict=True) for i in at])
    rare = np.flatnonzero(np.isin(seen.hashes, wanted))
    rare_hashes, rare_text, found = seen.hashes[rare], np.searchsorted(seen.bounds, rare, "right") - 1, []
    for k, (notice, part, at) in enumerate(zip(notices, parts, probes, strict=True)):
        # A notice cut off by its text's start or end may begin outside of it.
        begins = [np.stack([rare_text[hit], rare[hit] - i], 1) for i in at for hit in [rare_hashes == part[i]]]
        begins, votes = np.unique(np.concatenate(begins), axis=0, return_counts=True)
        # Enough of the rare words must agree on where the notice begins.
        begins = begins[votes >= (len(at) if notice.least == 1 else len(at) - 1)]
        key = _hashes(notice.key)
        key_at = next(i for i in range(len(part)) if (part[i : i + len(key)] == key).all() and i + len(key) <= len(part))
        for text, start in begins.tolist():
            low, high = seen.bounds[text], seen.bounds[text + 1]
            stands = np.zeros(len(part), bool)
            a, b = max(start, low), min(start + len(part), high)
            stands[a - start : b - start] = seen.hashes[a:b] == part[a - start : b - start]
            if stands.mean() >= notice.least and stands[key_at : key_at + len(key)].all():
                found.append((text, k, int(a - low), float(stands.mean())))
    return np.diff(seen.bounds), sorted(found)


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``found``, an array of
    (label, base, first_word, share) in text order by notice.

    Case counts not at all and punctuation only between words.  Null and empty
    texts have no words and no licence; repeated rows are scanned each, and
    other columns are ignored."""
    rarity = word_rarity(docs, notices, text)
    entry = pa.struct([("label", pa.string()), ("base", pa.bool_()), ("first_word", pa.int64()), ("share", pa.float64())])

    def look(batches):
        for batch in batches:
            n_words, found = matches(batch.column(1), notices, rarity)
            rows = [[] for _ in n_words]
            for i, k, first, share in found:
                rows[i].append({"label": notices[k].label, "base": notices[k].base, "first_word": first, "share": share})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(rows, pa.list_(entry))], ["doc_id", "n_words", "found"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        look, f"doc_id {kind}, n_words long, found array<struct<label: string, base: boolean, first_word: long, share: double>>"
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names, where its licence phrases stand, and
    how completely its best notice does."""
    found = scan(documents(spark, tables_dir, "doc_id", "text"))
    base = F.filter("found", lambda x: x["base"])
    joined = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")
    places = F.transform(base, lambda x: x["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
