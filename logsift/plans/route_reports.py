"""Reports per route over current curated requests.

A route is a url's path up to its first '?' with all-digit segments as
':id'.  Each function takes ``(spark, tables_dir)``; the ``*_SQL`` constants
state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.operators.lineage import cut
from logsift.functions import values as V
from logsift.plans.current import CURRENT_ROWS_SQL, ROUTE_SQL, bytes_sum, count_rows, current, signed_in, with_route
from logsift.operators.quantiles import approx_percentiles, exact_percentiles
from logsift.operators.topk import top_k_per_group

def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and route: requests, distinct signed-in users, bytes served
    and mean processing time."""
    signed = signed_in()
    return (
        with_route(current(spark, tables_dir))
        .groupBy("source", "route")
        .agg(
            count_rows().alias("requests"),
            F.count_distinct(F.when(signed, F.col("email"))).alias("users"),
            bytes_sum().alias("bytes"),
            F.avg("processing_time").cast("double").alias("mean_processing_time"),
        )
    )


ROUTE_COUNTS_SQL = CURRENT_ROWS_SQL + f"""
select source, route, count(*)::BIGINT as requests,
       count(distinct case when email <> '-' then email end)::BIGINT as users,
       coalesce(sum(bytesize), 0)::BIGINT as bytes,
       avg(processing_time)::DOUBLE as mean_processing_time
from (select *, {ROUTE_SQL} as route from cur) group by source, route
"""


def top_pages_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested routes of each daily file."""
    counts = with_route(current(spark, tables_dir)).groupBy("source", "log_date", "route").agg(
        count_rows().alias("requests")
    )
    order = Window.partitionBy("source", "log_date").orderBy(F.col("requests").desc(), F.col("route").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("source", "log_date", "rank", "route", "requests")


TOP_PAGES_PER_DAY_SQL = CURRENT_ROWS_SQL + f"""
select source, log_date, rank, route, requests from (
    select source, log_date, route, count(*)::BIGINT as requests,
           row_number() over (partition by source, log_date order by count(*) desc, route asc nulls last)::INTEGER as rank
    from (select *, {ROUTE_SQL} as route from cur) group by source, log_date, route)
where rank <= 10
"""


def heavy_hitter_routes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Routes that take at least ``share`` of all current requests, with
    their counts.  Route counts are exact: the aggregate has one row per
    route, so it is cheap at any volume; the total is summed from it."""
    counts = with_route(current(spark, tables_dir)).groupBy("route").agg(count_rows().alias("requests_estimate"))
    counts = cut(counts)
    total = counts.agg(F.sum("requests_estimate")).first()[0] or 0
    return counts.where(F.col("requests_estimate") >= F.lit(total * share)).select("route", "requests_estimate")


HEAVY_HITTER_ROUTES_SQL = CURRENT_ROWS_SQL + f""",
r as (select {ROUTE_SQL} as route from cur)
select route, count(*)::BIGINT as requests_estimate from r group by route
having count(*) * 100 >= (select count(*) from r)
"""


def latency_percentiles_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile of processing
    time per route."""
    out = exact_percentiles(with_route(current(spark, tables_dir)), ["route"], "processing_time")
    return out.select("route", F.col("count").alias("timed_requests"), "p50", "p95", "p99")


LATENCY_PERCENTILES_PER_ROUTE_SQL = CURRENT_ROWS_SQL + f""",
t as (select {ROUTE_SQL} as route, processing_time as v from cur where processing_time is not null),
r as (select route, v, row_number() over (partition by route order by v) as rn, count(*) over (partition by route) as n from t)
select route, any_value(n)::BIGINT as timed_requests,
       min(v) filter (where rn >= (n * 50 + 99) // 100) as p50,
       min(v) filter (where rn >= (n * 95 + 99) // 100) as p95,
       min(v) filter (where rn >= (n * 99 + 99) // 100) as p99
from r group by route
"""


def approx_latency_quantiles(spark: SparkSession, tables_dir: str, relative_accuracy: float = 0.01) -> DataFrame:
    """Median, 95th and 99th percentile of processing time per route, each
    within ``relative_accuracy`` of the exact value, from log histograms."""
    out = approx_percentiles(
        with_route(current(spark, tables_dir)), ["route"], "processing_time", relative_accuracy=relative_accuracy
    )
    return out.select("route", F.col("count").alias("timed_requests"), "p50", "p95", "p99")


def slowest_requests_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest requests of each daily file."""
    rows = current(spark, tables_dir).where(F.col("processing_time").isNotNull())
    order = [
        F.col("processing_time").desc(),
        F.col("datetime").asc_nulls_last(),
        F.col("url").asc_nulls_last(),
        F.col("ip").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
    ]
    cols = ["source", "log_date", "processing_time", "datetime", "url", "ip", "email", "status_code"]
    ranked = top_k_per_group(rows.select(*cols), ["source", "log_date"], order, k)
    return ranked.select("source", "log_date", "rank", *cols[2:])


SLOWEST_REQUESTS_PER_DAY_SQL = CURRENT_ROWS_SQL + """
select source, log_date, rank, processing_time, datetime, url, ip, email, status_code from (
    select *, row_number() over (partition by source, log_date
        order by processing_time desc, datetime asc nulls last, url asc nulls last, ip asc nulls last,
                 email asc nulls last)::INTEGER as rank
    from cur where processing_time is not null)
where rank <= 10
"""


def referer_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per source and referring host (ASCII lower-cased)."""
    rows = current(spark, tables_dir).where(F.col("referer").contains("://"))
    return rows.groupBy("source", V.referer_host(F.col("referer")).alias("host")).agg(count_rows().alias("requests"))


REFERER_DOMAIN_COUNTS_SQL = CURRENT_ROWS_SQL + """
select source,
       translate(regexp_extract(substr(referer, strpos(referer, '://') + 3), '^[^/?#]*'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
       count(*)::BIGINT as requests
from cur where contains(referer, '://') group by all
"""



def route_error_hotspots(spark: SparkSession, tables_dir: str, min_requests: int = 20, factor: float = 3.0) -> DataFrame:
    """Route-hours whose server-error rate is at least ``factor`` times the
    route's own rate over the whole period (and above zero), with at least
    ``min_requests`` requests: failing endpoints during traffic storms."""
    rows = with_route(current(spark, tables_dir)).where(F.col("datetime").isNotNull())
    err = F.col("status_code").startswith("5")
    hourly = rows.groupBy("route", V.floor_time(F.col("datetime"), 3600).alias("hour")).agg(
        count_rows().alias("requests"), F.count_if(err).alias("server_errors")
    )
    per_route = Window.partitionBy("route")
    rate = (F.col("server_errors") / F.col("requests")).cast("double")
    overall = (F.sum("server_errors").over(per_route) / F.sum("requests").over(per_route)).cast("double")
    return (
        hourly.select("route", "hour", "requests", "server_errors", rate.alias("error_rate"), overall.alias("route_error_rate"))
        .where(
            (F.col("requests") >= min_requests)
            & (F.col("server_errors") > 0)
            & (F.col("error_rate") >= F.lit(factor) * F.col("route_error_rate"))
        )
    )


ROUTE_ERROR_HOTSPOTS_SQL = CURRENT_ROWS_SQL + f""",
h as (
    select {ROUTE_SQL} as route, date_trunc('hour', datetime) as hour, count(*) as requests,
           count(*) filter (where starts_with(status_code, '5')) as server_errors
    from cur where datetime is not null group by all
),
o as (select route, (sum(server_errors) / sum(requests))::DOUBLE as route_error_rate from h group by route)
select h.route, hour, requests::BIGINT as requests, server_errors::BIGINT as server_errors,
       (server_errors / requests)::DOUBLE as error_rate, route_error_rate
from h join o on h.route is not distinct from o.route
where requests >= 20 and server_errors > 0 and server_errors / requests >= 3.0 * route_error_rate
"""


