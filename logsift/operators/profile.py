"""Profiling aggregates: counts, frequency tables, funnels and value sets.

All of them aggregate inside Spark (partial, then final), so nothing but the
small result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.topk import top_k


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the total."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, col: str, count_col: str = "requests") -> DataFrame:
    """Rows per non-NULL value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def sort_by_frequency(counts: DataFrame, col: str, count_col: str = "requests", ascending: bool = False) -> DataFrame:
    """A frequency table ordered by count, ties broken by value."""
    by_count = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return counts.orderBy(by_count, F.col(col).asc())


def top_values(df: DataFrame, col: str, k: int = 20, count_col: str = "requests") -> DataFrame:
    """The ``k`` commonest values, ranked from 1; ties broken by value."""
    return top_k(value_counts(df, col, count_col), [F.col(count_col).desc(), F.col(col).asc()], k)


def head(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under an explicit order."""
    return df.orderBy(*order_by).limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The set of values of ``col``."""
    return df.select(col).distinct()


def present_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: total rows, rows holding a value (not NULL, not empty,
    not exactly '-') and the number of distinct such values."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.v")
    present = F.col("v").isNotNull() & (F.col("v") != "") & (F.col("v") != "-")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(present).alias("present_rows"),
        F.count_distinct(F.when(present, F.col("v"))).alias("distinct_present"),
    )


def profile(df: DataFrame, cols: Sequence[str], count_col: str = "requests") -> DataFrame:
    """One (column_name, value, requests) table over several columns: the
    data behind a set of distribution charts.  NULL values are not counted."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias(count_col)
    )


def filter_funnel(df: DataFrame, stages: Sequence[tuple[str, Column]], first: str = "all", rows: str | None = None) -> DataFrame:
    """Rows left after each successive filter, in one pass.  Aggregated input
    names the column that says how many ``rows`` each of its rows stands for.

    Stage 0 is every row; stage ``i`` keeps the rows that pass filters 1 to
    ``i``.  ``removed`` is the previous stage's rows minus this one's, and
    ``removed_pct`` is 100 times that over the previous rows (NULL for stage
    0 or when the previous stage is empty)."""
    cond = F.lit(True)
    each = F.col(rows) if rows else F.lit(1)
    aggs = [F.coalesce(F.sum(each), F.lit(0)).alias("s0")]
    for i, (_, c) in enumerate(stages, 1):
        cond = cond & F.coalesce(c, F.lit(False))
        aggs.append(F.coalesce(F.sum(F.when(cond, each)), F.lit(0)).alias(f"s{i}"))
    names = [first] + [name for name, _ in stages]
    counts = df.agg(*aggs)
    long = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("stage_no"), F.lit(n).alias("stage"), F.col(f"s{i}").alias("rows"))
                    for i, n in enumerate(names)
                ]
            )
        ).alias("_s")
    ).select("_s.stage_no", "_s.stage", "_s.rows")
    prev = F.lag("rows").over(Window.orderBy("stage_no"))
    return long.select(
        F.col("stage_no").cast("int"),
        "stage",
        F.col("rows").cast("bigint"),
        F.coalesce(prev - F.col("rows"), F.lit(0)).cast("bigint").alias("removed"),
        F.when(prev > 0, F.lit(100.0) * (prev - F.col("rows")) / prev).cast("double").alias("removed_pct"),
    )


def value_sets(df: DataFrame, key: str, col: str, set_col: str | None = None, rows: str | None = None) -> DataFrame:
    """Per value of ``key``: the sorted set of ``col`` values seen with it and
    the row count.  Sets are deduplicated map-side, so they stay as small as
    the number of distinct values.  ``rows`` is as for :func:`filter_funnel`."""
    requests = F.sum(rows) if rows else F.count(F.lit(1))
    return df.groupBy(key).agg(F.sort_array(F.collect_set(col)).alias(set_col or f"{col}_set"), requests.alias("requests"))
