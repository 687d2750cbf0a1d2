"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept and returns those it keeps itself, with the same columns; the last
returns where each document's tokens stand in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm import exact_dedup, language, mixing, near_dup, packing
from logsift.llm.store import stored
from logsift.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognised language.  The network learns from the
    languages that the documents are labelled with."""
    return language.in_known_language(docs, language.fit(docs.select("text", "lang")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return near_dup.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source as often as its target weight asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    pieces = packing.token_pieces(docs, packing.default_vocabulary())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", packing.tokens_crc32("tokens").alias("ids_crc32")))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
