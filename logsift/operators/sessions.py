"""Sessions: a user's requests split wherever the gap exceeds a limit.

Requests are first reduced per ``(user, time bucket)``, with buckets as wide
as the gap.  No gap inside a half-open bucket can exceed the limit, so each
bucket is one piece of a session, and the reduction is a partial-then-final
aggregate that stays balanced even for a user with a third of all rows.
The pieces are then chained per user in time order; a user has at most one
piece per bucket, a number bound by the time span, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.values import epoch_micros


def session_pieces(df: DataFrame, user: str, ts: str, gap_seconds: int, measures: dict[str, Column]) -> DataFrame:
    """Per (user, bucket): first and last time plus the partial measures."""
    bucket = F.floor(epoch_micros(F.col(ts)) / F.lit(gap_seconds * 1_000_000)).alias("_bucket")
    return df.groupBy(user, bucket).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), *[agg.alias(name) for name, agg in measures.items()]
    )


def chain_pieces(pieces: DataFrame, user: str, gap_seconds: int, measures: dict[str, str]) -> DataFrame:
    """Joins pieces whose gap is at most ``gap_seconds`` into sessions.
    ``measures`` maps each partial column to how pieces combine: 'sum',
    'min', 'max', 'first' / 'last' for the value of the earliest / latest
    piece, or 'joined' for arrays that follow each other in time."""
    order = Window.partitionBy(user).orderBy("_start")
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    prev_end = F.lag("_end").over(order)
    starts = pieces.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_start") > prev_end + gap), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    def combined(name: str, how: str):
        if how == "first":
            return F.min_by(name, F.struct("_start", name))
        if how == "last":
            return F.max_by(name, F.struct("_end", name))
        if how == "joined":
            return F.flatten(F.array_sort(F.collect_list(F.struct("_start", name)))[name])
        return {"sum": F.sum, "min": F.min, "max": F.max}[how](name)

    return numbered.groupBy(user, "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        *[combined(name, how).alias(name) for name, how in measures.items()],
    ).drop("_session")


def sessionize(
    df: DataFrame,
    user: str,
    ts: str,
    gap_seconds: int = 1800,
    bytes_col: str | None = None,
) -> DataFrame:
    """One row per session: user, session_start, session_end, requests and,
    with ``bytes_col``, bytes (NULL adds nothing).  A gap of exactly
    ``gap_seconds`` continues the session."""
    measures = {"requests": F.count(F.lit(1))}
    combine = {"requests": "sum"}
    if bytes_col:
        measures["bytes"] = F.coalesce(F.sum(bytes_col), F.lit(0)).cast("bigint")
        combine["bytes"] = "sum"
    pieces = session_pieces(df.where(F.col(ts).isNotNull()), user, ts, gap_seconds, measures)
    out = chain_pieces(pieces, user, gap_seconds, combine)
    cols = [user, "session_start", "session_end", F.col("requests").cast("bigint").alias("requests")]
    if bytes_col:
        cols.append(F.col("bytes").cast("bigint").alias("bytes"))
    return out.select(*cols)
