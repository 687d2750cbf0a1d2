"""Transforms and reports over parsed requests.

``parsed_requests`` holds the 13 string fields of earlier log lines plus
``file_path``; an empty quoted field arrives as NULL.  Each function takes
``(spark, tables_dir)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.functions.agent import ALLOWED_BROWSERS, agent_labels, device
from logsift.functions.line import PARSED_FIELDS
from logsift.operators import filters as R
from logsift.operators import typed as X
from logsift.operators.enrich import enrich_groups
from logsift.operators.joins import broadcast_if_small
from logsift.operators.lineage import fresh_path, staged
from logsift.operators.parse import fill_empty, label_missing
from logsift.operators.profile import filter_funnel, present_counts as present_counts_of, value_counts, value_sets
from logsift.plans.models import consensus
from logsift.sources import tables
from logsift.sources.files import write_quarantine

ALL_COLUMNS_SQL = (
    "ip, identifier, email, time, request, url, protocol, status_code, bytesize, referer, user_agent, go_agent, "
    "processing_time, file_path"
)

# DuckDB: a time field read as dd/MMM/yyyy:HH:mm:ss wall-clock, else NULL.
LOG_TIME_SQL = (
    "case when regexp_full_match(time, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
    "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') then try_strptime(time, '%d/%b/%Y:%H:%M:%S') end"
)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.parsed_requests(spark, tables_dir)


def _count():
    return F.count(F.lit(1))


# ------------------------------------------------------- row transforms


def fill_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or empty values of the 13 parsed fields become '-'."""
    return fill_empty(_parsed(spark, tables_dir))


FILL_EMPTY_FIELDS_SQL = (
    "select "
    + ", ".join(f"coalesce(nullif({c}, ''), '-') as {c}" for c in PARSED_FIELDS)
    + ", file_path from parsed_requests"
)


def label_missing_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An exact '-' in identifier and go_agent shown as 'No Data'."""
    return label_missing(_parsed(spark, tables_dir))


LABEL_MISSING_MARKERS_SQL = """
select ip, case when identifier = '-' then 'No Data' else identifier end as identifier, email, time, request, url,
       protocol, status_code, bytesize, referer, user_agent,
       case when go_agent = '-' then 'No Data' else go_agent end as go_agent, processing_time, file_path
from parsed_requests
"""


def filter_valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a time or a recognised protocol (HTTP/1.0, HTTP/1.1)."""
    return R.filter_valid(_parsed(spark, tables_dir))


FILTER_VALID_REQUESTS_SQL = f"""
select {ALL_COLUMNS_SQL} from parsed_requests
where coalesce(time, '-') <> '-' or coalesce(protocol in ('HTTP/1.0', 'HTTP/1.1'), false)
"""


def filter_valid_requests_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with both a time and a recognised protocol."""
    return R.filter_valid(_parsed(spark, tables_dir), strict=True)


FILTER_VALID_REQUESTS_STRICT_SQL = f"""
select {ALL_COLUMNS_SQL} from parsed_requests
where coalesce(time, '-') <> '-' and coalesce(protocol in ('HTTP/1.0', 'HTTP/1.1'), false)
"""


def type_request_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time as TIMESTAMP_NTZ ``datetime``, byte size as BIGINT and processing
    time as DOUBLE; unreadable values become NULL."""
    return X.type_request_fields(_parsed(spark, tables_dir))


# DuckDB: byte size typed: '-' is 0, ASCII digits within 64 bits their value.
BYTESIZE_SQL = (
    "case when bytesize = '-' then 0::BIGINT when regexp_full_match(bytesize, '[0-9]+') "
    "then try_cast(bytesize as BIGINT) end"
)
PROCESSING_TIME_SQL = (
    "case when regexp_full_match(processing_time, '[0-9]+(\\.[0-9]*)?|\\.[0-9]+') "
    "then try_cast(processing_time as DOUBLE) end"
)

TYPE_REQUEST_FIELDS_SQL = f"""
select ip, identifier, email, {LOG_TIME_SQL} as datetime, request, url, protocol, status_code,
       {BYTESIZE_SQL} as bytesize, referer, user_agent, go_agent, {PROCESSING_TIME_SQL} as processing_time, file_path
from parsed_requests
"""


def derive_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The e-mail field replaced by ``user_id``, its text before the first '@'."""
    return X.with_user_id(_parsed(spark, tables_dir))


DERIVE_USER_ID_SQL = """
select ip, identifier, case when email is null then null else split_part(email, '@', 1) end as user_id, time, request,
       url, protocol, status_code, bytesize, referer, user_agent, go_agent, processing_time, file_path
from parsed_requests
"""


def rows_with_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that carry a client identity (identifier not NULL, not '-')."""
    return R.filter_present(_parsed(spark, tables_dir), "identifier")


ROWS_WITH_IDENTIFIER_SQL = f"select {ALL_COLUMNS_SQL} from parsed_requests where identifier <> '-'"


def oversized_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose byte size needs more than 32 bits, with its value."""
    rows = _parsed(spark, tables_dir).withColumn("bytes", V.byte_size(F.col("bytesize")))
    return rows.where(F.col("bytes") >= F.lit(2**31)).select(
        "file_path", "ip", "email", "time", "request", "url", "status_code", "bytes"
    )


OVERSIZED_RESPONSES_SQL = f"""
select file_path, ip, email, time, request, url, status_code, bytes from (
    select *, {BYTESIZE_SQL} as bytes from parsed_requests)
where bytes >= 2147483648
"""


def typing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a present time, byte size or processing time that will not
    type, with the sorted reasons; they are also set aside in a fresh folder
    on the session's shared storage."""
    return quarantine_typing_rejects(spark, tables_dir, fresh_path(spark, "rejects"))


def quarantine_typing_rejects(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the typing rejects with their reasons to ``out_dir`` (Parquet,
    one folder per daily file, replaced on rerun) and returns them."""
    rejects = staged(X.typing_rejects(_parsed(spark, tables_dir)), "rejects")
    write_quarantine(rejects, out_dir)
    return rejects


TYPING_REJECTS_SQL = f"""
select file_path, time, bytesize, processing_time, reasons from (
    select file_path, time, bytesize, processing_time,
           list_filter([
               case when bytesize is not null and bytesize <> '-' and ({BYTESIZE_SQL}) is null then 'bytesize' end,
               case when processing_time is not null and processing_time <> '-' and ({PROCESSING_TIME_SQL}) is null
                    then 'processing_time' end,
               case when time is not null and time <> '-' and ({LOG_TIME_SQL}) is null then 'time' end
           ], lambda x: x is not null) as reasons
    from parsed_requests)
where len(reasons) > 0
"""


def stack_daily_logs(
    spark: SparkSession,
    tables_dir: str,
    source: str = "web",
    first_day: str = "2025-01-06",
    days: int = 5,
) -> DataFrame:
    """Rows of ``days`` consecutive daily files of one source, stacked with
    duplicates kept.  The file list is a literal IN filter, pushed to the scan."""
    start = dt.date.fromisoformat(first_day)
    paths = [
        f"{source}_log/log_{d:%m}/access_{d.isoformat()}.txt" for d in (start + dt.timedelta(days=i) for i in range(days))
    ]
    return _parsed(spark, tables_dir).where(F.col("file_path").isin(*paths))


STACK_DAILY_LOGS_SQL = f"""
select {ALL_COLUMNS_SQL} from parsed_requests
where file_path in ('web_log/log_01/access_2025-01-06.txt', 'web_log/log_01/access_2025-01-07.txt',
                    'web_log/log_01/access_2025-01-08.txt', 'web_log/log_01/access_2025-01-09.txt',
                    'web_log/log_01/access_2025-01-10.txt')
"""


# ------------------------------------------------------------ frequencies


def present_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed field: total rows, rows holding a value, distinct values."""
    return present_counts_of(_parsed(spark, tables_dir), PARSED_FIELDS)


PRESENT_COUNTS_SQL = " union all ".join(
    f"select '{c}' as column_name, count(*)::BIGINT as total_rows, "
    f"count(*) filter (where {c} is not null and {c} <> '' and {c} <> '-')::BIGINT as present_rows, "
    f"count(distinct case when {c} <> '' and {c} <> '-' then {c} end)::BIGINT as distinct_present "
    f"from parsed_requests"
    for c in PARSED_FIELDS
)


def go_agent_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per client-app tag, most frequent first."""
    counts = value_counts(_parsed(spark, tables_dir), "go_agent")
    return counts.orderBy(F.col("requests").desc(), F.col("go_agent").asc())


GO_AGENT_VALUE_COUNTS_SQL = """
select go_agent, count(*)::BIGINT as requests from parsed_requests where go_agent is not null
group by go_agent order by requests desc, go_agent
"""


def protocol_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct protocol values with their row counts, most frequent first."""
    counts = value_counts(_parsed(spark, tables_dir), "protocol")
    return counts.orderBy(F.col("requests").desc(), F.col("protocol").asc())


PROTOCOL_VALUE_COUNTS_SQL = """
select protocol, count(*)::BIGINT as requests from parsed_requests where protocol is not null
group by protocol order by requests desc, protocol
"""


def _agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct agents with their request counts and labels.  Labels are
    computed once per distinct agent, after a partial aggregate."""
    counts = _parsed(spark, tables_dir).groupBy("user_agent").agg(_count().alias("requests"))
    return counts.select("user_agent", F.inline(F.array(agent_labels(F.col("user_agent")))), "requests")


def classify_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user agent with browser, os, device and request count."""
    return _agents(spark, tables_dir)


def agents_of_device_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw agents classified as device Other, with request counts,
    most frequent first: unclassified traffic to review."""
    other = _agents(spark, tables_dir).where(F.col("device") == "Other")
    return other.select("user_agent", "browser", "os", "requests").orderBy(
        F.col("requests").desc(), F.col("user_agent").asc_nulls_first()
    )


def os_sets_per_go_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each go_agent tag, the sorted set of OS families seen with it and
    its row count: if each tag maps to OS families the agent already gives,
    go_agent adds nothing."""
    groups = fill_empty(_parsed(spark, tables_dir)).groupBy("user_agent", "go_agent").agg(_count().alias("rows"))
    return value_sets(enrich_groups(groups), "go_agent", "os", "os_set", "rows").orderBy("go_agent")


def notebook_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of valid enriched requests left after each profiling filter:
    all rows, without Electron, without OS Other, without device Other."""
    valid = R.filter_valid(fill_empty(_parsed(spark, tables_dir)))
    return filter_funnel(
        enrich_groups(valid.groupBy("user_agent").agg(_count().alias("rows"))),
        [
            ("without Electron", F.col("browser") != "Electron"),
            ("without OS Other", F.col("os") != "Other"),
            ("without device Other", F.col("device") != "Other"),
        ],
        rows="rows",
    )


def _rule_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, log-text bytes and response bytes per agent, source and week of the
    file date, with the first curation ``rule`` that removes them, or 'kept'."""
    filled = fill_empty(_parsed(spark, tables_dir))
    text_bytes = sum(F.octet_length(c).cast("long") for c in PARSED_FIELDS)
    groups = filled.groupBy(
        "user_agent",
        V.source_of_path(F.col("file_path")).alias("source"),
        V.week_start(V.date_of_path(F.col("file_path"))).alias("week_start"),
        R.valid_condition().alias("valid"),
    ).agg(_count().alias("rows"), F.sum(text_bytes).alias("text_bytes"), F.coalesce(F.sum(V.byte_size(F.col("bytesize"))), F.lit(0)).alias("served_bytes"))
    rule = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(~F.coalesce(F.col("browser").isin(*ALLOWED_BROWSERS), F.lit(False)), F.lit("browser not allowed"))
        .when(~F.coalesce(F.col("os") != "Other", F.lit(False)), F.lit("unknown os"))
        .otherwise(F.lit("kept"))
    )
    return enrich_groups(groups).withColumn("rule", rule)


def bytes_removed_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the curation rules remove, per week of the file date and in
    total (level 1, week_start NULL): rows in, rows removed, bytes of log
    text removed (what the removal saves in storage) and response bytes of
    the removed rows."""
    removed = F.col("rule") != "kept"
    of_removed = lambda c: F.coalesce(F.sum(F.when(removed, F.col(c))), F.lit(0)).cast("bigint")
    return (
        _rule_volumes(spark, tables_dir)
        .rollup("week_start")
        .agg(
            F.when(F.grouping_id() == 0, 0).otherwise(1).cast("int").alias("level"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            of_removed("rows").alias("removed_rows"),
            of_removed("text_bytes").alias("removed_text_bytes"),
            of_removed("served_bytes").alias("removed_served_bytes"),
        )
        .select("level", "week_start", "rows", "removed_rows", "removed_text_bytes", "removed_served_bytes")
    )


# ----------------------------------------------------- addresses and users


def _timed(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", V.log_time(F.col("time"))).where(F.col("_t").isNotNull())


def hostile_ip_windows(
    spark: SparkSession, tables_dir: str, min_requests: int = 30, min_client_errors: int = 10
) -> DataFrame:
    """Five-minute windows where one address sent at least ``min_requests``
    requests or ``min_client_errors`` 4xx responses."""
    rows = _timed(_parsed(spark, tables_dir).where(V.is_present(F.col("ip"))))
    counts = rows.groupBy("ip", V.floor_time(F.col("_t"), 300).alias("window_start")).agg(
        _count().alias("requests"), F.count_if(F.col("status_code").startswith("4")).alias("client_errors")
    )
    return counts.where((F.col("requests") >= min_requests) | (F.col("client_errors") >= min_client_errors))


HOSTILE_IP_WINDOWS_SQL = f"""
select ip, time_bucket(interval 5 minute, t) as window_start, count(*)::BIGINT as requests,
       count(*) filter (where starts_with(status_code, '4'))::BIGINT as client_errors
from (select *, {LOG_TIME_SQL} as t from parsed_requests)
where ip <> '-' and t is not null
group by ip, time_bucket(interval 5 minute, t)
having count(*) >= 30 or count(*) filter (where starts_with(status_code, '4')) >= 10
"""


def auth_failure_bursts(spark: SparkSession, tables_dir: str, min_failures: int = 5) -> DataFrame:
    """Ten-minute windows with at least ``min_failures`` 401/403 responses for
    one address and one account ('-' groups anonymous attempts)."""
    rows = _parsed(spark, tables_dir).where(
        F.col("status_code").isin("401", "403") & V.is_present(F.col("ip")) & F.col("email").isNotNull()
    )
    counts = _timed(rows).groupBy("ip", "email", V.floor_time(F.col("_t"), 600).alias("window_start")).agg(
        _count().alias("failures")
    )
    return counts.where(F.col("failures") >= min_failures)


AUTH_FAILURE_BURSTS_SQL = f"""
select ip, email, time_bucket(interval 10 minute, t) as window_start, count(*)::BIGINT as failures
from (select *, {LOG_TIME_SQL} as t from parsed_requests)
where status_code in ('401', '403') and ip <> '-' and email is not null and t is not null
group by ip, email, time_bucket(interval 10 minute, t)
having count(*) >= 5
"""


def ip_user_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client address: requests, distinct signed-in users and anonymous
    requests, to find gateways and shared machines."""
    signed = V.is_present(F.col("email"))
    return (
        _parsed(spark, tables_dir)
        .where(V.is_present(F.col("ip")))
        .groupBy("ip")
        .agg(
            _count().alias("requests"),
            F.count_distinct(F.when(signed, F.col("email"))).alias("users"),
            F.count_if(~signed).alias("anonymous_requests"),
        )
    )


IP_USER_FANOUT_SQL = """
select ip, count(*)::BIGINT as requests, count(distinct case when email <> '-' then email end)::BIGINT as users,
       count(*) filter (where email is null or email = '-')::BIGINT as anonymous_requests
from parsed_requests where ip <> '-' group by ip
"""


def user_agent_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signed-in user: distinct agents and client addresses used."""
    agent_ok = V.is_present(F.col("user_agent")) & (F.col("user_agent") != "")
    return (
        _parsed(spark, tables_dir)
        .where(V.is_present(F.col("email")))
        .groupBy("email")
        .agg(
            F.count_distinct(F.when(agent_ok, F.col("user_agent"))).alias("agents"),
            F.count_distinct(F.when(V.is_present(F.col("ip")), F.col("ip"))).alias("ips"),
            _count().alias("requests"),
        )
    )


USER_AGENT_DIVERSITY_SQL = """
select email,
       count(distinct case when user_agent <> '-' and user_agent <> '' then user_agent end)::BIGINT as agents,
       count(distinct case when ip <> '-' then ip end)::BIGINT as ips,
       count(*)::BIGINT as requests
from parsed_requests where email <> '-' group by email
"""


def rule_removal_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, log-text bytes and response bytes removed by each curation rule
    on its own, per source and week of the file date: the first rule that
    rejects a row is charged with it (invalid, browser not allowed, unknown
    OS), and 'kept' rows are listed too, so each (source, week) adds up to
    its input."""
    volumes = _rule_volumes(spark, tables_dir).groupBy("source", "week_start", "rule")
    return volumes.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "text_bytes", "served_bytes")])


def agent_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of the file date: requests whose agent has a usable human
    review, and how many of them the rule table labels with a device class
    other than the reviewers' consensus.  A rising share says the rule
    table needs new entries."""
    agreed = broadcast_if_small(
        consensus(tables.agent_reviews(spark, tables_dir)).select("user_agent", F.col("device_class").alias("_agreed"))
    )
    rows = _parsed(spark, tables_dir).select("file_path", "user_agent").join(agreed, "user_agent")
    per_agent = rows.groupBy(V.week_start(V.date_of_path(F.col("file_path"))).alias("week_start"), "user_agent", "_agreed").agg(
        _count().alias("n")
    )
    labelled = per_agent.withColumn("_rule", device(F.coalesce(F.col("user_agent"), F.lit(""))))
    return (
        labelled.groupBy("week_start")
        .agg(
            F.sum("n").cast("bigint").alias("reviewed_requests"),
            F.coalesce(F.sum(F.when(F.col("_rule") != F.col("_agreed"), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("disagreeing_requests"),
        )
        .withColumn("disagreement", (F.col("disagreeing_requests") / F.col("reviewed_requests")).cast("double"))
    )


def login_success_after_failures(
    spark: SparkSession, tables_dir: str, min_failures: int = 5, within_minutes: int = 30
) -> DataFrame:
    """Password-guessing bursts (at least ``min_failures`` 401/403 for one
    address and account in a ten-minute window) followed by a successful
    (2xx or 3xx) POST to a login path from the same address for the same
    account, from the window's start until ``within_minutes`` after its end:
    likely compromised accounts.  Bursts are few, so they are broadcast
    behind a size check against the successful logins."""
    bursts = broadcast_if_small(auth_failure_bursts(spark, tables_dir, min_failures))
    status = F.col("status_code")
    logins = _timed(
        _parsed(spark, tables_dir).where(
            (F.col("request") == "POST")
            & F.col("url").startswith("/login")
            & (status.startswith("2") | status.startswith("3"))
            & V.is_present(F.col("ip"))
            & F.col("email").isNotNull()
        )
    ).select("ip", "email", F.col("_t").alias("success_at"))
    horizon = F.expr(f"INTERVAL {10 + int(within_minutes)} MINUTES")
    cond = (
        (logins["ip"] == bursts["ip"])
        & (logins["email"] == bursts["email"])
        & (logins["success_at"] >= bursts["window_start"])
        & (logins["success_at"] < bursts["window_start"] + horizon)
    )
    joined = logins.join(bursts, cond)
    return joined.groupBy(bursts["ip"], bursts["email"], bursts["window_start"], bursts["failures"]).agg(
        F.min("success_at").alias("first_success_at"), F.count(F.lit(1)).alias("successes")
    )


LOGIN_SUCCESS_AFTER_FAILURES_SQL = f"""
with t as (select *, {LOG_TIME_SQL} as ts from parsed_requests),
b as (
    select ip, email, time_bucket(interval 10 minute, ts) as window_start, count(*)::BIGINT as failures
    from t where status_code in ('401', '403') and ip <> '-' and email is not null and ts is not null
    group by all having count(*) >= 5
),
s as (
    select ip, email, ts from t
    where request = 'POST' and starts_with(url, '/login') and (starts_with(status_code, '2') or starts_with(status_code, '3'))
      and ip <> '-' and email is not null and ts is not null
)
select b.ip, b.email, b.window_start, b.failures, min(s.ts) as first_success_at, count(*)::BIGINT as successes
from b join s on s.ip = b.ip and s.email = b.email and s.ts >= b.window_start and s.ts < b.window_start + interval 40 minute
group by b.ip, b.email, b.window_start, b.failures
"""
