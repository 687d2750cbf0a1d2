"""Cutting lineage in iterative jobs.

Iterative jobs checkpoint each round's small state into the folder the
cluster names in ``spark.checkpoint.dir`` (read from the session), so a lost
executor costs one round, not the whole history, and plans stay shallow.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.  Only a local-mode session without
    one gets a fresh temporary folder; a cluster must configure a shared one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logsift-checkpoint-"))
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """``df`` materialised into the checkpoint folder, with its lineage cut.

    The frame is cached while it is written, so the checkpoint write reads
    the cached blocks instead of computing the frame a second time."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder that nothing uses yet."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str = "staged") -> DataFrame:
    """``df`` written once as Parquet to a fresh path and read from there, for
    rows that several outputs share and that are too many to cache."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging(df: DataFrame, name: str = "staged", partition_by: tuple[str, ...] = ()):
    """``staged`` for the length of a ``with`` block: the copy is deleted at its
    end, so everything read from it must have been written by then."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    try:
        df.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        copy = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        copy.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(copy, True)
