"""A star schema of the curated requests: a narrow fact table, and one
dimension table per text column that stores each text once.

Under one root folder, ``members/dimension=<column>`` holds the (member,
member_id) rows of each dimension and ``requests`` the facts by source and date.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.joins import broadcast_if_small
from logsift.operators.lineage import fresh_path, staged
from logsift.plans.current import count_rows, current
from logsift.sources import files

DIMENSIONS = ("ip", "email", "url", "referer", "browser", "os", "device")
MEMBERS = "member string, member_id long, dimension string"


def members(spark: SparkSession, root: str) -> DataFrame:
    """All members that loads into ``root`` gave an id so far."""
    try:
        return spark.read.schema(MEMBERS).parquet(f"{root}/members")
    except AnalysisException:
        return spark.createDataFrame([], MEMBERS)


def _used(rows: DataFrame, suffix: str, name: str) -> DataFrame:
    """How many rows have each value of the dimensions, in one pass."""
    each = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d + suffix).alias(name)) for d in DIMENSIONS])
    return rows.select(F.explode(each).alias("v")).where(F.col(f"v.{name}").isNotNull()).groupBy("v.dimension", f"v.{name}").agg(count_rows().alias("requests"))


def load_star(rows: DataFrame, root: str) -> DataFrame:
    """Loads curated ``rows`` and returns every member with its requests.

    Members that earlier loads stored keep their ids; new ones get ids above all
    earlier ones.  The facts of each (source, log_date) in ``rows`` are replaced,
    so loading again changes nothing, also after a load that was cut off.  Raises
    ValueError if a fact has an id without a member.  One load at a time."""
    spark = rows.sparkSession
    known = members(spark, root)
    first = (known.agg(F.max("member_id")).first()[0] or 0) + 1
    new = _used(rows, "", "member").join(known, ["dimension", "member"], "left_anti")
    # Numbered as they are written and only read from there, so a task that runs again changes no id.
    new = staged(new.select("member", (F.monotonically_increasing_id() + first).alias("member_id"), "dimension"), "members")
    new.write.mode("append").partitionBy("dimension").parquet(f"{root}/members")

    known = members(spark, root)
    facts = rows
    for d in DIMENSIONS:
        ids = known.where(F.col("dimension") == d).select(F.col("member").alias(d), F.col("member_id").alias(f"{d}_id"))
        facts = facts.join(broadcast_if_small(ids), d, "left")
    files.write_partitioned_parquet(facts.drop(*DIMENSIONS), f"{root}/requests", ["source", "log_date"])

    used = staged(_used(requests(spark, root), "_id", "member_id"), "used")
    lost = used.join(known, ["dimension", "member_id"], "left_anti").take(5)
    if lost:
        raise ValueError(f"facts without a member, such as {lost}")
    return known.join(used, ["dimension", "member_id"], "left").select("dimension", "member", "member_id", F.coalesce("requests", F.lit(0)).alias("requests"))


def requests(spark: SparkSession, root: str) -> DataFrame:
    """The fact table: curated requests with ids in place of texts."""
    return spark.read.parquet(f"{root}/requests")


def with_texts(facts: DataFrame, known: DataFrame) -> DataFrame:
    """Facts with the ids replaced by their members again."""
    for d in DIMENSIONS:
        texts = known.where(F.col("dimension") == d).select(F.col("member_id").alias(f"{d}_id"), F.col("member").alias(d))
        facts = facts.join(broadcast_if_small(texts), f"{d}_id", "left").drop(f"{d}_id")
    return facts


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of the current curated requests with its id and its requests,
    as loaded into a new star schema."""
    return load_star(current(spark, tables_dir), fresh_path(spark, "star"))
