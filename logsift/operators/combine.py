"""Stacking logs of several days or sources into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_logs(*dfs: DataFrame) -> DataFrame:
    """All rows of every frame, duplicates kept, columns matched by name.
    Reading several files in one scan does the same without a union."""
    if not dfs:
        raise ValueError("union_logs needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), dfs)
