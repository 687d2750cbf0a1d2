"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words, and each of its documents an
expected number of copies in proportion to the document's weight.  Its whole
copies are certain; the rest is a fixed-size sample with unequal odds:
documents are ranked by random odds divided by inclusion odds, and the lowest
ranks are taken until the target is met.

Everything is DataFrame expressions.  No source is ever sorted as a whole:
ranks are summed up in narrow bands, and only the band where a source meets
its target is ordered document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.store import documents, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Rank bands per source; one holds about that share of a source's documents.
BANDS = 10_000


def size_in_words(text: str = "text") -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_weight(size: str = "size") -> Column:
    """A document's weight by its words: one more each time they double, so long
    documents, which teach more about long contexts, are taken more often."""
    return F.length(F.bin(F.col(size))).cast("double")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows (source, size).

    Sources in ascending order, null last, have ``weights`` in turn and divide
    ``share`` of all words by them.  No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight, until none is
    above.  That is one level for all: a source gets its weight times the level
    or its limit, whichever is less, and sources reach their limits in order of
    limit by weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, whole = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    spare = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = spare / F.sum("weight").over(after)
    open_level = F.when(F.col("limit") / F.col("weight") >= level, level)
    levelled = sources.withColumn("place", F.row_number().over(rising)).withColumn("level", open_level)
    first_open = F.min(F.when(F.col("level").isNotNull(), F.struct("place", "level"))).over(whole)["level"]
    return levelled.withColumn("level", first_open).select(
        "source", "source_size", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), "limit").alias("target")
    )


def expected_copies(sized: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``whole`` copies for certain and the ``inclusion`` probability of one
    more, for each source and document weight, with the source's ``source_size``
    and ``target`` and the words ``rest`` that the sample has to give.

    Copies are the weight times one level per source, at most ``most``, and
    their words add up to the target.  Heavier documents reach ``most`` first.
    A weight that is null, zero or less takes nothing."""
    classes = sized.where("weight > 0").groupBy("source", "weight").agg(F.sum("size").alias("words")).withColumnRenamed("source", "_source")
    classes = classes.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    falling = Window.partitionBy("source").orderBy(F.col("weight").desc())
    before, after = falling.rowsBetween(Window.unboundedPreceding, -1), falling.rowsBetween(0, Window.unboundedFollowing)
    spare = F.col("target") - F.coalesce(F.sum("words").over(before), F.lit(0)) * F.lit(float(most))
    level = F.try_divide(spare, F.sum(F.col("words") * F.col("weight")).over(after))
    classes = classes.withColumn("level", level)
    # The heaviest documents below the limit set the level for all lighter ones.
    open_level = F.when(F.col("level") * F.col("weight") <= most, F.struct(-F.col("weight"), "level"))
    everywhere = Window.partitionBy("source")
    classes = classes.withColumn("level", F.min(open_level).over(everywhere)["level"])
    copies = F.when(F.col("source_size") == 0, 0.0).otherwise(F.coalesce(F.least(F.col("level") * F.col("weight"), F.lit(float(most))), F.lit(float(most))))
    # Rounded, so that one copy short of a hair is one copy.
    classes = classes.withColumn("copies", F.round(copies, 12)).withColumn("whole", F.floor("copies").cast("long"))
    classes = classes.withColumn("inclusion", F.col("copies") - F.col("whole"))
    rest = F.sum(F.col("inclusion") * F.col("words")).over(everywhere)
    return classes.select("source", "weight", "source_size", "target", "whole", "inclusion", rest.alias("rest"))


def _rank(inclusion: Column, key: str, seed: int) -> Column:
    """Random odds by inclusion odds, brought into 0 to 1 without changing the
    order; the same document always has the same rank.  Null if it has no odds."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = uniform / (1 - uniform) * (1 - inclusion) / inclusion
    return F.when(inclusion > 0, ratio / (1 + ratio))


def cuts(sized: DataFrame, targets: DataFrame, seed: int = 1, most: float = MOST_COPIES) -> DataFrame:
    """How to take documents so that each source's words come near its target.

    ``sized`` has (doc_id, source, size, weight).  Returns ``expected_copies``
    and who of a source gets one more: ranks up to ``cut`` (null: none), the last
    that fit under the target, and the later rank ``filler`` whose size comes
    closest to what is missing."""
    shares = expected_copies(sized, targets, most).withColumnsRenamed({"source": "_source", "weight": "_weight"})
    ranked = (
        sized.join(shares, F.col("source").eqNullSafe(F.col("_source")) & (F.col("weight") == F.col("_weight")))
        .where("inclusion > 0 and size > 0")
        .select("_source", "rest", "size", _rank(F.col("inclusion"), "doc_id", seed).alias("rank"))
        .withColumn("band", F.floor(F.col("rank") * BANDS))
    )
    up_to = Window.partitionBy("_source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (
        ranked.groupBy("_source", "band").agg(F.sum("size").alias("words"), F.first("rest").alias("_rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(up_to), F.lit(0)))
        .where("before < _rest and _rest <= before + words")
        .select(F.col("_source").alias("_s"), F.col("band").alias("_band"), "before")
    )
    met = ranked.join(bands, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("band") == F.col("_band")))
    total = F.col("before") + F.sum("size").over(Window.partitionBy("_source").orderBy("rank"))
    within = F.when(F.col("total") <= F.col("rest"), F.struct("total", "rank"))
    ends = (
        met.withColumn("total", total).groupBy(F.col("_source").alias("_e"))
        .agg(F.max(within).alias("last"), F.first("before").alias("before"), F.first("band").alias("band"), F.first("rest").alias("_rest"))
        .select(
            "_e",
            F.coalesce(F.col("last.rank"), F.col("band") / BANDS - 1e-13).alias("cut"),
            (F.col("_rest") - F.coalesce(F.col("last.total"), F.col("before"))).alias("gap"),
        )
    )
    later = ranked.join(ends, F.col("_source").eqNullSafe(F.col("_e"))).where(F.col("rank") > F.col("cut"))
    closest = later.groupBy(F.col("_source").alias("_f")).agg(
        F.min(F.when(F.abs(F.col("gap") - F.col("size")) < F.col("gap"), F.struct(F.abs(F.col("gap") - F.col("size")), "rank")))["rank"].alias("filler")
    )
    return (
        shares.join(ends, F.col("_source").eqNullSafe(F.col("_e")), "left")
        .join(closest, F.col("_source").eqNullSafe(F.col("_f")), "left")
        .select(F.col("_source").alias("source"), F.col("_weight").alias("weight"), "source_size", "target", "whole", "inclusion", "cut", "filler")
    )


def copies_taken(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (with doc_id, source and weight) with ``copies``, the times the
    mix takes each document, and its source's ``source_size`` and ``target``.
    ``plan`` comes from ``cuts``."""
    plan = plan.withColumnsRenamed({"source": "_source", "weight": "_weight"})
    rank = _rank(F.col("inclusion"), "doc_id", seed)
    extra = F.coalesce(rank <= F.col("cut"), F.lit(False)) | F.coalesce(rank == F.col("filler"), F.lit(False))
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["_source"]) & (docs["weight"] == plan["_weight"]))
    return joined.select(*[docs[c] for c in docs.columns], "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    seed: int = 1,
    weight: Column | None = None,
) -> DataFrame:
    """``docs`` (with doc_id, text and source) as the mix takes them: a document
    taken twice is there twice, one not taken is not there.

    ``weight`` says how often a document is taken relative to others of its
    source (default: ``length_weight``).  It may be any expression over ``docs``
    with few distinct values, such as a quality score rounded to two places;
    null, zero or less leaves a document out.

    A null source is a source of its own, the last.  Rows equal in doc_id share
    their luck.  Sources without words take nothing.  The same seed gives the
    same mix, and other columns are kept as they are."""
    own = F.lit(None).cast("double") if weight is None else weight.cast("double")
    # Whole rows travel as one column, so that theirs may have any names.
    rows = docs.select("doc_id", "source", size_in_words().alias("size"), own.alias("weight"), F.struct("*").alias("document"))
    if weight is None:
        rows = rows.withColumn("weight", length_weight())
    sized = stored(rows.drop("document"), "sizes")
    plan = stored(cuts(sized, source_targets(sized, weights, share, most), seed, most), "cuts")
    taken = copies_taken(rows, plan, seed)
    return taken.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes,
    with its source's size and target."""
    docs = documents(spark, tables_dir, "doc_id", "text", "source")
    sized = stored(docs.select("doc_id", "source", size_in_words().alias("size")).withColumn("weight", length_weight()), "sizes")
    taken = copies_taken(sized, cuts(sized, source_targets(sized)))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
