"""Top-k rows per group that stays balanced when one group is huge.

A plain window over a group sends the whole group to one task.  Here rows are
first ranked within ``(group, salt)``, with the salt spreading a large group
over many tasks, and only the best ``k`` of each salted slice survive.  The
final ranking then sees at most ``k * salts`` rows per group.  The result is
the same set a single window would pick; rows equal in every ordering column
are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in
    ``rank_col`` (INT)."""
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    slices = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return slices.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole frame under ``order``, numbered from 1.

    ``orderBy().limit()`` becomes a top-k in every partition merged in one
    task, so only ``k`` rows per partition move; use it on aggregated
    frames, where ``k`` times the partition count stays small."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
