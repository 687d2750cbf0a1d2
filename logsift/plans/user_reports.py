"""Reports per signed-in user and per session over current curated requests.

Users are e-mails compared exactly; NULL and '-' are anonymous.  Each
function takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the
same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.operators.lineage import cut
from logsift.plans.current import CURRENT_ROWS_SQL, ROUTE_SQL, bytes_sum, count_rows, current, signed_in, with_route
from logsift.operators.sessions import chain_pieces, session_pieces, sessionize
from logsift.operators.topk import top_k

def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct signed-in users per day of activity (request date), overall
    and per source, with the request count."""
    rows = current(spark, tables_dir).where(signed_in() & F.col("datetime").isNotNull())
    return rows.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count_distinct("email").alias("users"),
        F.count_distinct(F.when(F.col("source") == "web", F.col("email"))).alias("web_users"),
        F.count_distinct(F.when(F.col("source") == "admin", F.col("email"))).alias("admin_users"),
        count_rows().alias("requests"),
    )


DAILY_ACTIVE_USERS_SQL = CURRENT_ROWS_SQL + """
select datetime::DATE as day, count(distinct email)::BIGINT as users,
       count(distinct case when source = 'web' then email end)::BIGINT as web_users,
       count(distinct case when source = 'admin' then email end)::BIGINT as admin_users,
       count(*)::BIGINT as requests
from cur where email <> '-' and datetime is not null group by datetime::DATE
"""


def new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active users seen for the first time, and the others."""
    rows = current(spark, tables_dir).where(signed_in() & F.col("datetime").isNotNull())
    active = rows.select("email", F.to_date("datetime").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("email"))
    marked = active.withColumn("_first", first)
    return marked.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("_first")).alias("new_users"),
        F.count_if(F.col("day") > F.col("_first")).alias("returning_users"),
    )


NEW_VS_RETURNING_USERS_SQL = CURRENT_ROWS_SQL + """,
act as (select distinct email, datetime::DATE as day from cur where email <> '-' and datetime is not null),
firsts as (select email, min(day) as fd from act group by email)
select day, count(*) filter (where day = fd)::BIGINT as new_users, count(*) filter (where day > fd)::BIGINT as returning_users
from act join firsts using (email) group by day
"""


def user_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signed-in user: first and last request time, active days and requests."""
    rows = current(spark, tables_dir).where(signed_in())
    return rows.groupBy("email").agg(
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.count_distinct(F.to_date("datetime")).cast("int").alias("active_days"),
        count_rows().alias("requests"),
    )


USER_FIRST_LAST_SEEN_SQL = CURRENT_ROWS_SQL + """
select email, min(datetime) as first_seen, max(datetime) as last_seen,
       count(distinct datetime::DATE)::INTEGER as active_days, count(*)::BIGINT as requests
from cur where email <> '-' group by email
"""


def bytes_per_user_top(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` signed-in users served the most bytes, ranked from 1."""
    per_user = current(spark, tables_dir).where(signed_in()).groupBy("email").agg(
        bytes_sum().alias("bytes"), count_rows().alias("requests")
    )
    ranked = top_k(per_user, [F.col("bytes").desc(), F.col("email").asc()], k)
    return ranked.select("rank", "email", "bytes", "requests")


BYTES_PER_USER_TOP_SQL = CURRENT_ROWS_SQL + """
select * from (
    select row_number() over (order by coalesce(sum(bytesize), 0) desc, email)::INTEGER as rank, email,
           coalesce(sum(bytesize), 0)::BIGINT as bytes, count(*)::BIGINT as requests
    from cur where email <> '-' group by email)
where rank <= 100 order by rank
"""


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each signed-in user's requests split into sessions wherever the gap
    exceeds ``gap_minutes`` (both sources together)."""
    rows = current(spark, tables_dir).where(signed_in() & F.col("datetime").isNotNull())
    return sessionize(rows, "email", "datetime", gap_minutes * 60, bytes_col="bytesize")


USER_SESSIONS_SQL = CURRENT_ROWS_SQL + """,
r as (select email, datetime, bytesize from cur where email <> '-' and datetime is not null),
g as (
    select *, case when lag(datetime) over w is null or datetime - lag(datetime) over w > interval 30 minute
                   then 1 else 0 end as new_session
    from r window w as (partition by email order by datetime)
),
s as (
    select *, sum(new_session) over (partition by email order by datetime
                                     rows between unbounded preceding and current row) as sid
    from g
)
select email, min(datetime) as session_start, max(datetime) as session_end, count(*)::BIGINT as requests,
       coalesce(sum(bytesize), 0)::BIGINT as bytes
from s group by email, sid
"""



def entry_exit_pages(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per route: how many signed-in sessions (split at gaps over
    ``gap_minutes``) start there and how many end there, with the share of
    all sessions: the pages where users arrive and where they leave.  Ties
    at the same second go to the greatest route (entry: smallest)."""
    rows = with_route(current(spark, tables_dir)).where(signed_in() & F.col("datetime").isNotNull())
    gap = gap_minutes * 60
    pieces = session_pieces(
        rows,
        "email",
        "datetime",
        gap,
        {
            "entry": F.min_by("route", F.struct("datetime", "route")),
            "exit": F.max_by("route", F.struct("datetime", "route")),
        },
    )
    sessions = chain_pieces(pieces, "email", gap, {"entry": "first", "exit": "last"})
    ends = sessions.select(
        F.explode(
            F.array(
                F.struct(F.col("entry").alias("route"), F.lit(1).alias("e"), F.lit(0).alias("x")),
                F.struct(F.col("exit").alias("route"), F.lit(0).alias("e"), F.lit(1).alias("x")),
            )
        ).alias("_p")
    ).select("_p.*")
    counts = ends.groupBy("route").agg(F.sum("e").cast("bigint").alias("entries"), F.sum("x").cast("bigint").alias("exits"))
    counts = cut(counts)
    total = counts.agg(F.sum("entries")).first()[0] or 0
    return counts.select(
        "route",
        "entries",
        "exits",
        (F.col("entries") / F.lit(total)).cast("double").alias("entry_share"),
        (F.col("exits") / F.lit(total)).cast("double").alias("exit_share"),
    )


ENTRY_EXIT_PAGES_SQL = CURRENT_ROWS_SQL + f""",
r as (select email, datetime, {ROUTE_SQL} as route from cur where email <> '-' and datetime is not null),
g as (
    select *, case when lag(datetime) over w is null or datetime - lag(datetime) over w > interval 30 minute
                   then 1 else 0 end as new_session
    from r window w as (partition by email order by datetime)
),
s as (
    select *, sum(new_session) over (partition by email order by datetime
                                     rows between unbounded preceding and current row) as sid
    from g
),
firsts as (
    select email, sid, route as entry from (
        select *, row_number() over (partition by email, sid order by datetime, route nulls first) as rn from s)
    where rn = 1
),
lasts as (
    select email, sid, route as exit from (
        select *, row_number() over (partition by email, sid order by datetime desc, route desc nulls last) as rn from s)
    where rn = 1
),
p as (select entry as route, 1 as en, 0 as ex from firsts union all select exit, 0, 1 from lasts)
select route, sum(en)::BIGINT as entries, sum(ex)::BIGINT as exits,
       (sum(en) / (select count(*) from firsts))::DOUBLE as entry_share,
       (sum(ex) / (select count(*) from firsts))::DOUBLE as exit_share
from p group by route
"""


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many came back in each later week.

    Users shrink to one row per active week first, so a very active one costs no
    more than others."""
    rows = current(spark, tables_dir).where(signed_in() & F.col("datetime").isNotNull())
    day = F.to_date("datetime")
    weeks = rows.select("email", F.date_sub(day, F.weekday(day)).alias("week")).groupBy("email").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(count_rows().alias("active_users"))
    cohort = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("retention"))


WEEKLY_USER_RETENTION_SQL = CURRENT_ROWS_SQL + """,
a as (select distinct email, date_trunc('week', datetime)::DATE as week from cur where email <> '-' and datetime is not null),
c as (select email, min(week) as cohort_week from a group by email),
n as (select cohort_week, count(*) as users from c group by all)
select c.cohort_week, a.week, n.users::BIGINT as cohort_users, count(*)::BIGINT as active_users, count(*) / n.users as retention
from a join c using (email) join n using (cohort_week) group by c.cohort_week, a.week, n.users
"""
