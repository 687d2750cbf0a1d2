"""From raw lines to the 13 parsed string fields.

The line regex is evaluated once per line inside a generator, so Catalyst
cannot copy the expensive expression into every filter that is later pushed
below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.line import PARSED_FIELDS, finish_fields, joined_fields, recovered_fields

FIELDS = "_fields"


def with_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_fields``: the 13 fields of a well-formed line, NULL otherwise.

    The regex result comes out of a generator, so it is computed once per
    line and no filter on the fields can be pushed below it."""
    raw = df.select("*", F.explode(F.array(joined_fields(F.col(value)))).alias("_joined"))
    return raw.select(*df.columns, finish_fields(F.col(value), F.col("_joined")).alias(FIELDS))


def parse_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Well-formed lines as 13 named string columns; other columns pass through
    and ``value`` is dropped.  Malformed lines give no row."""
    parsed = with_fields(df, value).where(F.col(FIELDS).isNotNull())
    keep = [c for c in df.columns if c != value]
    return parsed.select(*keep, *[F.get(F.col(FIELDS), i).alias(n) for i, n in enumerate(PARSED_FIELDS)])


def split_malformed(df: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: parsed well-formed rows, and malformed rows unchanged.

    Every input row lands in exactly one of the two.  When both are written,
    pass a stored :func:`with_fields` result to :func:`split_fielded` so the
    regex runs once.
    """
    return split_fielded(with_fields(df, value), df.columns, value)


def split_fielded(fielded: DataFrame, columns, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` from a frame that already carries ``_fields``;
    ``columns`` are the original input columns."""
    keep = [c for c in columns if c != value]
    good = fielded.where(F.col(FIELDS).isNotNull()).select(
        *keep, *[F.get(F.col(FIELDS), i).alias(n) for i, n in enumerate(PARSED_FIELDS)]
    )
    bad = fielded.where(F.col(FIELDS).isNull()).select(*columns)
    return good, bad


def with_recovered_fields(bad: DataFrame, value: str = "value") -> DataFrame:
    """Malformed rows with ``_fields``: the 13 fields where the line can still be
    read (see :func:`logsift.functions.line.recovered_fields`), else NULL.
    :func:`split_fielded` tells the two apart."""
    return bad.withColumn(FIELDS, recovered_fields(F.col(value)))


def malformed_per_file(bad: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Count of malformed rows per file."""
    return bad.groupBy(file_col).agg(F.count(F.lit(1)).alias("malformed"))


def fill_empty(df: DataFrame, cols=PARSED_FIELDS, marker: str = "-") -> DataFrame:
    """NULL or empty values of ``cols`` become the missing marker; every other
    value, spaces included, is unchanged.  Idempotent."""
    cols = set(cols)
    return df.select(
        *[
            F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(marker)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def drop_redundant(df: DataFrame) -> DataFrame:
    """Drops identifier (always '-'), go_agent (implied by the agent) and
    protocol (constant in practice)."""
    return df.drop("identifier", "go_agent", "protocol")


def label_missing(df: DataFrame, cols=("identifier", "go_agent"), label: str = "No Data") -> DataFrame:
    """Shows an exact '-' as ``label`` in ``cols``, for display."""
    cols = set(cols)
    return df.select(
        *[
            F.when(F.col(c) == "-", F.lit(label)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )
