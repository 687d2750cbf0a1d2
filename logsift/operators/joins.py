"""Joins against small derived tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most bytes of values broadcast to every executor.
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes``.

    The size is measured first, strings by their bytes; a larger frame is
    returned unmarked, so its join shuffles both sides.  Nothing is cached, so
    the next call sees tables as they are then.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    width = F.lit(16 * len(df.columns)).cast("long")
    for text in texts:
        width = width + text
    size = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def null_safe_keys(left: DataFrame, right: DataFrame, keys):
    """Join condition that matches NULL to NULL on every key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
