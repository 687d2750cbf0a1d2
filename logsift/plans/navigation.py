"""How users move through the site: routes in session order, and routes that
the same users visit.

Functions take ``(spark, tables_dir)`` and read current curated rows of
signed-in users; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.joins import broadcast_if_small
from logsift.operators.lineage import staged
from logsift.operators.sessions import chain_pieces, session_pieces
from logsift.plans.current import CURRENT_ROWS_SQL, ROUTE_SQL, current, signed_in, with_route
from logsift.sources import tables


def session_funnel_by_route(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per session of a signed-in user (split at gaps over ``gap_minutes``): the
    route of every request in order and the route where the session ends.
    Requests at the same time are ordered by route, a missing one first.

    Each half hour of a user is put in order on its own, and a session joins its
    half hours, so no task sorts all requests of a very active user."""
    rows = with_route(current(spark, tables_dir)).where(signed_in() & F.col("datetime").isNotNull())
    gap = gap_minutes * 60
    visits = F.array_sort(F.collect_list(F.struct("datetime", "route")))
    pieces = session_pieces(rows, "email", "datetime", gap, {"visits": visits})
    sessions = chain_pieces(pieces.withColumn("visits", F.col("visits.route")), "email", gap, {"visits": "joined"})
    return sessions.select("email", "session_start", F.col("visits").alias("routes"), F.element_at("visits", -1).alias("exit_route"))


SESSION_FUNNEL_BY_ROUTE_SQL = CURRENT_ROWS_SQL + f""",
r as (select email, datetime, {ROUTE_SQL} as route from cur where email <> '-' and datetime is not null),
g as (
    select *, case when lag(datetime) over w is null or datetime - lag(datetime) over w > interval 30 minute then 1 else 0 end as new_session
    from r window w as (partition by email order by datetime)
),
s as (select *, sum(new_session) over (partition by email order by datetime rows between unbounded preceding and current row) as sid from g)
select email, min(datetime) as session_start, list(route order by datetime, route nulls first) as routes,
       list(route order by datetime, route nulls first)[-1] as exit_route
from s group by email, sid
"""


def routes_of_same_users(visits: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Pairs of routes that at least ``least_share`` of all users use both of,
    from rows of (email, route), with ``lift``: how many times more users do
    than if routes were chosen independently.

    A pair can only be that frequent if both its routes are, so rare routes go
    before any pair is made; at most ``routes per user / least_share`` stay."""
    uses = staged(visits.select("email", "route").distinct(), "uses")
    users = uses.select("email").distinct().count()
    frequent = uses.groupBy("route").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least_share * users - 1e-9)
    frequent = staged(frequent, "frequent-routes")
    known = broadcast_if_small(frequent.select("route"))
    per_user = uses.join(known, "route").groupBy("email").agg(F.sort_array(F.collect_list("route")).alias("routes"))
    first = per_user.select("routes", F.posexplode("routes").alias("at", "route_a"))
    pairs = first.select("route_a", F.explode(F.slice("routes", F.col("at") + 2, F.size("routes"))).alias("route_b"))
    both = pairs.groupBy("route_a", "route_b").agg(F.count(F.lit(1)).alias("users_both")).where(F.col("users_both") >= least_share * users - 1e-9)
    for side in "ab":
        both = both.join(broadcast_if_small(frequent.select(F.col("route").alias(f"route_{side}"), F.col("users").alias(f"users_{side}"))), f"route_{side}")
    lift = F.col("users_both") * F.lit(float(users)) / (F.col("users_a").cast("double") * F.col("users_b"))
    return both.select("route_a", "route_b", "users_a", "users_b", "users_both", lift.alias("lift"))


def routes_used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of routes that at least one percent of signed-in users use both of,
    and how much more often than by chance."""
    rows = current(spark, tables_dir).where(signed_in() & F.col("url").isNotNull())
    return routes_of_same_users(with_route(rows))


ROUTES_USED_TOGETHER_SQL = CURRENT_ROWS_SQL + f""",
u as (select distinct email, {ROUTE_SQL} as route from cur where email <> '-' and url is not null),
n as (select count(distinct email) as users from u),
c as (select route, count(*) as users from u group by route),
p as (select a.route as route_a, b.route as route_b, count(*) as n_both from u a join u b on a.email = b.email and a.route < b.route group by all)
select route_a, route_b, a.users::BIGINT as users_a, b.users::BIGINT as users_b, n_both::BIGINT as users_both,
       n_both * n.users::DOUBLE / (a.users::DOUBLE * b.users) as lift
from p join c a on a.route = route_a join c b on b.route = route_b, n where n_both * 100 >= n.users
"""

PREDICTORS = ("ip", "email", "time", "request", "url", "status_code", "bytesize", "referer", "user_agent", "processing_time")
DROPPED = ("identifier", "protocol", "go_agent")


def dropped_column_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each field that curation keeps predicts each column it drops:
    the share of rows that have the most frequent dropped value of their group,
    beside the share of the most frequent value overall.

    One scan counts the combinations of dropped values per value of every field;
    all shares follow from those counts.  NULL is a value like any other."""
    rows = tables.parsed_requests(spark, tables_dir).select(*PREDICTORS, *DROPPED)
    # The whole table is one more group, under no predictor.
    fields = F.array(F.struct(F.lit(None).cast("string").alias("predictor"), F.lit(None).cast("string").alias("value")), *[F.struct(F.lit(p).alias("predictor"), F.col(p).alias("value")) for p in PREDICTORS])
    counts = rows.select(F.explode(fields).alias("f"), *DROPPED).groupBy("f.predictor", "f.value", *DROPPED).agg(F.count(F.lit(1)).alias("rows"))
    dropped = F.array(*[F.struct(F.lit(d).alias("dropped_column"), F.col(d).alias("dropped_value")) for d in DROPPED])
    per_value = counts.select("predictor", "value", F.explode(dropped).alias("d"), "rows").groupBy("predictor", "value", "d.dropped_column", "d.dropped_value").agg(F.sum("rows").alias("rows"))
    best = per_value.groupBy("predictor", "value", "dropped_column").agg(F.max("rows").alias("best"), F.sum("rows").alias("rows"))
    shares = best.groupBy("predictor", "dropped_column").agg(F.count(F.lit(1)).alias("predictor_values"), (F.sum("best") / F.sum("rows")).alias("share"))
    shares = staged(shares, "shares")
    baseline = shares.where("predictor is null").select("dropped_column", F.col("share").alias("baseline_share"))
    return shares.where("predictor is not null").join(F.broadcast(baseline), "dropped_column").select(
        "predictor", "dropped_column", "predictor_values", F.col("share").alias("predicted_share"), "baseline_share"
    )


DROPPED_COLUMN_EVIDENCE_SQL = " union all ".join(
    f"""select '{p}' as predictor, '{d}' as dropped_column, count(*)::BIGINT as predictor_values, sum(best) / sum(n) as predicted_share,
    (select max(n) / sum(n) from (select count(*) as n from parsed_requests group by {d})) as baseline_share
    from (select max(n) as best, sum(n) as n from (select {p}, count(*) as n from parsed_requests group by {p}, {d}) group by {p})"""
    for p in PREDICTORS
    for d in DROPPED
)
