"""Intermediate tables written to the cluster's shared checkpoint folder.

A written table cuts lineage, is computed once however often it is read, and
outlives lost executors.  Unlike an RDD checkpoint it is columnar, so later
steps read only the columns they need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logsift.operators.lineage import ensure_checkpoint_dir
from logsift.sources.tables import read_table

_written: list[str] = []


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _written.append(path)
    df.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, buckets: int, name: str, **options: str) -> DataFrame:
    """``stored``, dealt by ``key`` into ``buckets`` as it is written, so that
    grouping by the key moves none of these rows again."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    path = f"{ensure_checkpoint_dir(spark)}/{table}"
    _written.append(path)
    df.write.bucketBy(buckets, key).options(path=path, compression="zstd", **options).saveAsTable(table)
    held = spark.table(table)
    # The frame keeps the files and how they are dealt; the name is not needed.
    spark.sql(f"DROP TABLE {table}")
    return held


def discard_stored(spark: SparkSession) -> int:
    """Deletes the tables that ``stored`` wrote in this process; returns how
    many.  Call it once no frame built on them is needed any more."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    done = 0
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        done += bool(path.getFileSystem(conf).delete(path, True))
    return done


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The stored documents table, pruned to ``columns``."""
    return read_table(spark, tables_dir, "documents", columns)
