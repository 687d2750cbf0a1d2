"""Nearest-rank percentiles per group from value histograms.

The ``p``-th percentile is the smallest value ``v`` such that at least ``p``
percent of the group's values are at most ``v``; with ``n`` values that is
the value of rank ``ceil(p * n / 100)``.

Rows are first counted per ``(group, value)`` (exact) or per ``(group,
log-bucket)`` (approximate), with map-side partial aggregation, so a group
with billions of rows costs one histogram row per distinct value or bucket.
A running sum over each group's histogram then finds the rank.

The approximate histogram uses logarithmic buckets of ratio
``gamma = (1 + a) / (1 - a)``; every positive value in a bucket is within
relative error ``a`` of the bucket's representative ``2 * gamma**i / (gamma + 1)``.
Zero and negative values are kept exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(hist: DataFrame, group_cols: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """``hist`` has group_cols, ``_order`` (sortable), ``_value`` and ``_n``."""
    running = Window.partitionBy(*group_cols).orderBy("_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*group_cols)
    cum = hist.withColumn("_cum", F.sum("_n").over(running)).withColumn("_total", F.sum("_n").over(whole))
    aggs = [F.first("_total").alias("count")]
    for p in percents:
        need = F.floor((F.col("_total") * F.lit(p) + F.lit(99)) / F.lit(100))
        aggs.append(F.min_by("_value", F.when(F.col("_cum") >= need, F.col("_order"))).alias(f"p{p}"))
    return cum.groupBy(*group_cols).agg(*aggs)


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value: str, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Per group: ``count`` of non-NULL values and the exact nearest-rank ``pP``."""
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_order", F.col("_value"))
    )
    return _ranked(hist, group_cols, percents)


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percents: Sequence[int] = (50, 95, 99),
    relative_accuracy: float = 0.01,
) -> DataFrame:
    """Per group: exact ``count`` and each ``pP`` within ``relative_accuracy``
    of the exact nearest-rank value."""
    gamma = (1 + relative_accuracy) / (1 - relative_accuracy)
    v = F.col(value)
    index = F.ceil(F.log(v) / F.lit(math.log(gamma)))
    # (sign, bucket or exact value): negatives and zero exact, positives bucketed.
    order = (
        F.when(v > 0, F.struct(F.lit(1).alias("s"), index.cast("double").alias("k")))
        .otherwise(F.struct(F.signum(v).cast("int").alias("s"), v.alias("k")))
    )
    hist = (
        df.where(v.isNotNull())
        .groupBy(*group_cols, order.alias("_order"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rep = F.lit(2.0) * F.pow(F.lit(gamma), F.col("_order.k")) / F.lit(gamma + 1)
    hist = hist.withColumn("_value", F.when(F.col("_order.s") == 1, rep).otherwise(F.col("_order.k")))
    return _ranked(hist, group_cols, percents)
