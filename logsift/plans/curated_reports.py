"""Reports over the current rows of curated requests.

Every report reads ``curated_requests`` and keeps only the rows of each daily
file's latest curation run (see :mod:`logsift.operators.runs`); repeated rows
inside that run each count.  Each function takes ``(spark, tables_dir)`` and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over tables registered under their own names; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.functions.agent import DEVICE_CLASSES
from logsift.operators.profile import filter_funnel, profile
from logsift.operators.runs import latest_runs
from logsift.operators.sample import stratified_sample
from logsift.operators.topk import top_k
from logsift.plans.current import CURRENT_ROWS_SQL, bytes_sum, count_rows, current, signed_in
from logsift.sources import tables

# ---------------------------------------------------------------- frequencies


def _per_value(spark: SparkSession, tables_dir: str, col: str) -> DataFrame:
    counts = current(spark, tables_dir).groupBy(col).agg(count_rows().alias("requests"))
    return counts.orderBy(F.col("requests").desc(), F.col(col).asc())


def requests_per_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current curated requests per browser, most frequent first."""
    return _per_value(spark, tables_dir, "browser")


def requests_per_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current curated requests per operating system, most frequent first."""
    return _per_value(spark, tables_dir, "os")


def requests_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current curated requests per device class, most frequent first."""
    return _per_value(spark, tables_dir, "device")


REQUESTS_PER_BROWSER_SQL = CURRENT_ROWS_SQL + """
select browser, count(*)::BIGINT as requests from cur group by browser order by requests desc, browser
"""
REQUESTS_PER_OS_SQL = CURRENT_ROWS_SQL + """
select os, count(*)::BIGINT as requests from cur group by os order by requests desc, os
"""
REQUESTS_PER_DEVICE_SQL = CURRENT_ROWS_SQL + """
select device, count(*)::BIGINT as requests from cur group by device order by requests desc, device
"""


def top_browsers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` browsers with the most current requests, ranked from 1."""
    counts = current(spark, tables_dir).groupBy("browser").agg(count_rows().alias("requests"))
    ranked = top_k(counts, [F.col("requests").desc(), F.col("browser").asc()], k)
    return ranked.select("rank", "browser", "requests")


TOP_BROWSERS_SQL = CURRENT_ROWS_SQL + """
select * from (
    select row_number() over (order by count(*) desc, browser)::INTEGER as rank, browser, count(*)::BIGINT as requests
    from cur group by browser)
where rank <= 20 order by rank
"""


def browser_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per browser within each source and the browser's share of it."""
    counts = current(spark, tables_dir).groupBy("source", "browser").agg(count_rows().alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("source"))
    return counts.withColumn("share", (F.col("requests") / total).cast("double"))


BROWSER_SHARE_BY_SOURCE_SQL = CURRENT_ROWS_SQL + """
select source, browser, count(*)::BIGINT as requests,
       (count(*) / sum(count(*)) over (partition by source))::DOUBLE as share
from cur group by source, browser
"""


def profile_log_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of browser, os and device (current curated rows) and of
    identifier, go_agent and protocol (all parsed rows); NULL is not counted."""
    curated = profile(current(spark, tables_dir), ["browser", "os", "device"])
    parsed = profile(tables.parsed_requests(spark, tables_dir), ["identifier", "go_agent", "protocol"])
    return curated.unionByName(parsed)


PROFILE_LOG_COLUMNS_SQL = CURRENT_ROWS_SQL + """
select 'browser' as column_name, browser as value, count(*)::BIGINT as requests from cur where browser is not null group by browser
union all
select 'os', os, count(*)::BIGINT from cur where os is not null group by os
union all
select 'device', device, count(*)::BIGINT from cur where device is not null group by device
union all
select 'identifier', identifier, count(*)::BIGINT from parsed_requests where identifier is not null group by identifier
union all
select 'go_agent', go_agent, count(*)::BIGINT from parsed_requests where go_agent is not null group by go_agent
union all
select 'protocol', protocol, count(*)::BIGINT from parsed_requests where protocol is not null group by protocol
"""


# ------------------------------------------------------------ per daily file


def bot_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: current requests, those from automated clients
    (device Server) and their share."""
    return (
        current(spark, tables_dir)
        .groupBy("source", "log_date")
        .agg(count_rows().alias("requests"), F.count_if(F.col("device") == "Server").alias("server_requests"))
        .withColumn("server_share", (F.col("server_requests") / F.col("requests")).cast("double"))
    )


BOT_TRAFFIC_SHARE_SQL = CURRENT_ROWS_SQL + """
select source, log_date, count(*)::BIGINT as requests, count(*) filter (where device = 'Server')::BIGINT as server_requests,
       (count(*) filter (where device = 'Server') / count(*))::DOUBLE as server_share
from cur group by source, log_date
"""


def daily_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and file date: requests, signed-in requests, distinct users,
    bytes served and server errors."""
    signed = signed_in()
    return (
        current(spark, tables_dir)
        .groupBy("source", "log_date")
        .agg(
            count_rows().alias("requests"),
            F.count_if(signed).alias("signed_in_requests"),
            F.count_distinct(F.when(signed, F.col("email"))).alias("users"),
            bytes_sum().alias("bytes"),
            F.count_if(F.col("status_code").startswith("5")).alias("server_errors"),
        )
    )


DAILY_REQUEST_COUNTS_SQL = CURRENT_ROWS_SQL + """
select source, log_date, count(*)::BIGINT as requests,
       count(*) filter (where email is not null and email <> '-')::BIGINT as signed_in_requests,
       count(distinct case when email <> '-' then email end)::BIGINT as users,
       coalesce(sum(bytesize), 0)::BIGINT as bytes,
       count(*) filter (where starts_with(status_code, '5'))::BIGINT as server_errors
from cur group by source, log_date
"""


def status_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status code of each daily file, with the code's share."""
    counts = current(spark, tables_dir).groupBy("source", "log_date", "status_code").agg(count_rows().alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("source", "log_date"))
    return counts.withColumn("share", (F.col("requests") / total).cast("double"))


STATUS_CODE_MIX_SQL = CURRENT_ROWS_SQL + """
select source, log_date, status_code, count(*)::BIGINT as requests,
       (count(*) / sum(count(*)) over (partition by source, log_date))::DOUBLE as share
from cur group by source, log_date, status_code
"""


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct signed-in users per daily file, from theta sketches.

    A sketch with ``2**lg_nom_entries`` entries is exact below that many
    distinct users and within about 1% above it; sketches merge, so the
    same aggregate serves dashboards over any range of days."""
    return (
        current(spark, tables_dir)
        .where(signed_in())
        .groupBy("source", "log_date")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("email", lg_nom_entries)).cast("bigint").alias("users_estimate"))
    )


APPROX_DISTINCT_USERS_PER_DAY_SQL = CURRENT_ROWS_SQL + """
select source, log_date, count(distinct email)::BIGINT as users_estimate
from cur where email <> '-' group by source, log_date
"""


def curated_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: number of curation runs, the current one, and the rows
    of current and stale runs."""
    curated = tables.curated_requests(spark, tables_dir)
    per_run = curated.groupBy("source", "log_date", "run_id").agg(
        count_rows().alias("n"), F.max("written_at").alias("w")
    )
    latest = F.max(F.struct("w", "run_id", "n"))
    return per_run.groupBy("source", "log_date").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        latest.getField("run_id").alias("latest_run_id"),
        latest.getField("w").alias("latest_written_at"),
        latest.getField("n").alias("current_rows"),
        (F.sum("n") - latest.getField("n")).alias("stale_rows"),
    )


CURATED_RUN_HISTORY_SQL = """
with per_run as (
    select source, log_date, run_id, count(*) as n, max(written_at) as w from curated_requests group by all
),
ranked as (
    select *, row_number() over (partition by source, log_date order by w desc, run_id desc) as rn from per_run
)
select source, log_date, count(*)::INTEGER as runs,
       max(case when rn = 1 then run_id end) as latest_run_id,
       max(case when rn = 1 then w end) as latest_written_at,
       sum(case when rn = 1 then n else 0 end)::BIGINT as current_rows,
       sum(case when rn = 1 then 0 else n end)::BIGINT as stale_rows
from ranked group by source, log_date
"""


def validate_curated_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per rule over all rows of all runs, before any load:
    source not web/admin, batch not the month of log_date, unknown device."""
    curated = tables.curated_requests(spark, tables_dir)
    bad_source = ~F.coalesce(F.col("source").isin("web", "admin"), F.lit(False))
    bad_batch = ~F.coalesce(F.col("batch") == F.date_format("log_date", "MM"), F.lit(False))
    bad_device = ~F.coalesce(F.col("device").isin(*DEVICE_CLASSES), F.lit(False))
    counts = curated.agg(
        F.count_if(bad_source).alias("source"),
        F.count_if(bad_batch).alias("batch"),
        F.count_if(bad_device).alias("device"),
    )
    return counts.unpivot([], ["source", "batch", "device"], "rule", "violations")


VALIDATE_CURATED_PARTITIONS_SQL = """
select 'source' as rule, count(*) filter (where source is null or source not in ('web', 'admin'))::BIGINT as violations from curated_requests
union all
select 'batch', count(*) filter (where batch is null or log_date is null or batch <> strftime(log_date, '%m'))::BIGINT from curated_requests
union all
select 'device', count(*) filter (where device is null or device not in ('Computer', 'Phone', 'Tablet', 'Server', 'Other'))::BIGINT
from curated_requests
"""


def device_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows left after removing device Server, then device Other,
    with the rows and percentage each step removes."""
    not_server = F.coalesce(F.col("device") != "Server", F.lit(True))
    not_other = F.coalesce(F.col("device") != "Other", F.lit(True))
    return filter_funnel(current(spark, tables_dir), [("not Server", not_server), ("not Other", not_other)])


DEVICE_FILTER_FUNNEL_SQL = CURRENT_ROWS_SQL + """,
c as (
    select count(*) as a,
           count(*) filter (where device is distinct from 'Server') as b,
           count(*) filter (where device is distinct from 'Server' and device is distinct from 'Other') as c
    from cur
)
select 0::INTEGER as stage_no, 'all' as stage, a::BIGINT as rows, 0::BIGINT as removed, NULL::DOUBLE as removed_pct from c
union all
select 1, 'not Server', b::BIGINT, (a - b)::BIGINT, case when a = 0 then null else 100.0 * (a - b) / a end::DOUBLE from c
union all
select 2, 'not Other', c::BIGINT, (b - c)::BIGINT, case when b = 0 then null else 100.0 * (b - c) / b end::DOUBLE from c
"""


def sample_requests_per_day(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    """A uniform random sample of ``k`` current requests per daily file
    (all of them when the file has fewer), for manual review."""
    rows = current(spark, tables_dir).drop("run_id", "written_at")
    picked = stratified_sample(rows, ["source", "log_date"], k, seed)
    return picked.select(
        "source",
        "log_date",
        "ip",
        "email",
        "request",
        "url",
        "status_code",
        "bytesize",
        "referer",
        "processing_time",
        "browser",
        "os",
        "device",
        "datetime",
        "batch",
    )


# ------------------------------------------------------------- time series


def error_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and clock hour of the request time: requests, client and
    server errors, and the server-error rate."""
    rows = current(spark, tables_dir).where(F.col("datetime").isNotNull())
    return (
        rows.groupBy("source", V.floor_time(F.col("datetime"), 3600).alias("hour"))
        .agg(
            count_rows().alias("requests"),
            F.count_if(F.col("status_code").startswith("4")).alias("client_errors"),
            F.count_if(F.col("status_code").startswith("5")).alias("server_errors"),
        )
        .withColumn("error_rate", (F.col("server_errors") / F.col("requests")).cast("double"))
    )


ERROR_RATE_PER_HOUR_SQL = CURRENT_ROWS_SQL + """
select source, date_trunc('hour', datetime) as hour, count(*)::BIGINT as requests,
       count(*) filter (where starts_with(status_code, '4'))::BIGINT as client_errors,
       count(*) filter (where starts_with(status_code, '5'))::BIGINT as server_errors,
       (count(*) filter (where starts_with(status_code, '5')) / count(*))::DOUBLE as error_rate
from cur where datetime is not null group by source, date_trunc('hour', datetime)
"""


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour of the day for each source, with the hour's share."""
    rows = current(spark, tables_dir).where(F.col("datetime").isNotNull())
    counts = rows.groupBy("source", F.hour("datetime").cast("int").alias("hour_of_day")).agg(
        count_rows().alias("requests")
    )
    total = F.sum("requests").over(Window.partitionBy("source"))
    return counts.withColumn("share", (F.col("requests") / total).cast("double"))


HOURLY_TRAFFIC_PROFILE_SQL = CURRENT_ROWS_SQL + """
select source, hour(datetime)::INTEGER as hour_of_day, count(*)::BIGINT as requests,
       (count(*) / sum(count(*)) over (partition by source))::DOUBLE as share
from cur where datetime is not null group by source, hour(datetime)
"""


# ------------------------------------------------------- cubes and rollups


def method_status_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests by method and status code with all subtotals: level 0 per
    pair, 1 per method, 2 per status code, 3 the grand total."""
    return (
        current(spark, tables_dir)
        .cube("request", "status_code")
        .agg(F.grouping_id().cast("int").alias("level"), count_rows().alias("requests"))
        .select("level", "request", "status_code", "requests")
    )


METHOD_STATUS_CUBE_SQL = CURRENT_ROWS_SQL + """
select grouping(request, status_code)::INTEGER as level, request, status_code, count(*)::BIGINT as requests
from cur group by cube (request, status_code)
"""


def traffic_rollup_source_device_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per (source, device, browser), rolled up to
    (source, device), to source and to the total (levels 0 to 3)."""
    gid = F.grouping_id()
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3).cast("int")
    return (
        current(spark, tables_dir)
        .rollup("source", "device", "browser")
        .agg(level.alias("level"), count_rows().alias("requests"), bytes_sum().alias("bytes"))
        .select("level", "source", "device", "browser", "requests", "bytes")
    )


TRAFFIC_ROLLUP_SOURCE_DEVICE_BROWSER_SQL = CURRENT_ROWS_SQL + """
select case grouping(source, device, browser) when 0 then 0 when 1 then 1 when 3 then 2 else 3 end::INTEGER as level,
       source, device, browser, count(*)::BIGINT as requests, coalesce(sum(bytesize), 0)::BIGINT as bytes
from cur group by rollup (source, device, browser)
"""


def weekly_bytes_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and requests per source and week (Monday start, by file date),
    with per-source and grand totals (levels 0 to 2)."""
    gid = F.grouping_id()
    level = F.when(gid == 0, 0).when(gid == 1, 1).otherwise(2).cast("int")
    rows = current(spark, tables_dir).withColumn("week_start", V.week_start(F.col("log_date")))
    return (
        rows.rollup("source", "week_start")
        .agg(level.alias("level"), count_rows().alias("requests"), bytes_sum().alias("bytes"))
        .select("level", "source", "week_start", "requests", "bytes")
    )


WEEKLY_BYTES_ROLLUP_SQL = CURRENT_ROWS_SQL + """
select case grouping(source, week_start) when 0 then 0 when 1 then 1 else 2 end::INTEGER as level,
       source, week_start, count(*)::BIGINT as requests, coalesce(sum(bytesize), 0)::BIGINT as bytes
from (select *, date_trunc('week', log_date)::DATE as week_start from cur)
group by rollup (source, week_start)
"""


def latest_run_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current run of each daily file."""
    return latest_runs(tables.curated_requests(spark, tables_dir))


