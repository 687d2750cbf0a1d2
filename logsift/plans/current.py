"""Current rows of curated requests and the helpers the curated reports share.

A daily file's current rows are those of its latest curation run (see
:mod:`logsift.operators.runs`); ``CURRENT_ROWS_SQL`` states the same as a
DuckDB CTE ``cur`` for the reference SQL of the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.operators.runs import current_rows
from logsift.sources import tables

CURRENT_ROWS_SQL = """
with latest as (
    select source, log_date, run_id from (
        select source, log_date, run_id,
               row_number() over (partition by source, log_date order by written_at desc, run_id desc) as rn
        from curated_requests)
    where rn = 1
),
cur as (
    select c.* from curated_requests c
    join latest l on c.source = l.source and c.log_date = l.log_date and c.run_id = l.run_id
)
"""

# DuckDB: a url's route, the path before '?' with all-digit segments as ':id'.
ROUTE_SQL = (
    "case when url is null then null else array_to_string(list_transform(string_split(split_part(url, '?', 1), '/'), "
    "lambda s: case when regexp_full_match(s, '[0-9]+') then ':id' else s end), '/') end"
)


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rows(tables.curated_requests(spark, tables_dir))


def signed_in(col: str = "email") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "-")


def bytes_sum() -> Column:
    return F.coalesce(F.sum("bytesize"), F.lit(0)).cast("bigint")


def count_rows() -> Column:
    return F.count(F.lit(1))



def with_route(df: DataFrame) -> DataFrame:
    """Adds ``route``: the url's path with all-digit segments as ':id'."""
    return df.withColumn("route", V.route(F.col("url")))
