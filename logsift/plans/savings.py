"""Where the bytes of the logs go: by field and by query-string parameter.

Functions take ``(spark, tables_dir)`` and read all parsed requests; ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.functions.line import PARSED_FIELDS
from logsift.plans.current import ROUTE_SQL
from logsift.plans.navigation import DROPPED
from logsift.sources import tables


def monday(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def column_removal_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every field and its share of all fields, per week of the daily
    file and in total, and whether curation drops the field."""
    rows = tables.parsed_requests(spark, tables_dir)
    sums = [F.coalesce(F.sum(F.octet_length(f).cast("long")), F.lit(0)).alias(f) for f in PARSED_FIELDS]
    weekly = rows.withColumn("week", monday(V.date_of_path(F.col("file_path")))).rollup("week").agg(F.grouping("week").alias("all_weeks"), *sums)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("bytes")) for f in PARSED_FIELDS])
    whole = sum((F.col(f) for f in PARSED_FIELDS), F.lit(0))
    return weekly.select(F.when(F.col("all_weeks") == 1, "total").otherwise("week").alias("level"), "week", whole.alias("whole"), F.explode(fields).alias("f")).select(
        "level", "week", "f.field", "f.bytes", F.try_divide(F.col("f.bytes"), F.col("whole")).alias("share"), F.col("f.field").isin(*DROPPED).alias("dropped")
    )


COLUMN_REMOVAL_SAVINGS_SQL = (
    "with f as ("
    + " union all ".join(
        f"select date_trunc('week', regexp_extract(file_path, 'access_(.{{10}})', 1)::DATE)::DATE as week, '{f}' as field, "
        f"coalesce(strlen({f}), 0) as n from parsed_requests"
        for f in PARSED_FIELDS
    )
    + """), s as (
    select 'week' as level, week, field, sum(n)::BIGINT as bytes from f group by week, field
    union all select 'total', null, field, sum(n)::BIGINT from f group by field)
select level, week, field, bytes, bytes / nullif(sum(bytes) over (partition by level, week), 0) as share,
       field in ('identifier', 'protocol', 'go_agent') as dropped from s"""
)


def query_parameter_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and query-string parameter: how often it is given, with how
    many different values, and the bytes it takes in the logged urls.

    Equal values are counted together first, so that a parameter on every
    request costs one row per value and task."""
    rows = tables.parsed_requests(spark, tables_dir).where(F.col("url").contains("?"))
    pieces = F.split(F.expr("substring(url, locate('?', url) + 1)"), "&")
    given = rows.select(V.route(F.col("url")).alias("route"), F.explode(pieces).alias("piece")).where("piece <> ''")
    same = given.groupBy("route", "piece").agg(F.count(F.lit(1)).alias("n"))
    value = F.when(F.col("piece").contains("="), F.expr("substring(piece, locate('=', piece) + 1)")).otherwise("")
    same = same.select("route", F.substring_index("piece", "=", 1).alias("parameter"), value.alias("value"), "n", (F.col("n") * F.octet_length("piece")).alias("bytes"))
    # 'a' and 'a=' are different pieces with the same value.
    values = same.groupBy("route", "parameter", "value").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    return values.groupBy("route", "parameter").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_values"), F.sum("bytes").alias("bytes"))


QUERY_PARAMETER_BYTES_SQL = f"""
with p as (select {ROUTE_SQL} as route, unnest(string_split(substr(url, instr(url, '?') + 1), '&')) as piece from parsed_requests where contains(url, '?'))
select route, split_part(piece, '=', 1) as parameter, count(*)::BIGINT as occurrences,
       count(distinct case when contains(piece, '=') then substr(piece, instr(piece, '=') + 1) else '' end)::BIGINT as distinct_values,
       sum(strlen(piece))::BIGINT as bytes
from p where piece <> '' group by all
"""
