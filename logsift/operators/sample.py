"""Exact-size uniform random samples per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.topk import top_k_per_group


def stratified_sample(df: DataFrame, strata: Sequence[str], k: int, seed: int = 17) -> DataFrame:
    """Exactly ``min(k, n)`` rows of each stratum of ``n`` rows, drawn
    uniformly without replacement: every row gets an independent uniform key
    and the ``k`` smallest keys of each stratum are kept, which makes every
    subset of that size equally likely.  A different seed gives another
    sample."""
    keyed = df.withColumn("_u", F.rand(seed))
    picked = top_k_per_group(keyed, strata, [F.col("_u")], k, rank_col="_rank")
    return picked.drop("_u", "_rank")
