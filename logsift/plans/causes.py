"""Why a day's traffic jumped: the groups of requests that make up the rise."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.joins import broadcast_if_small
from logsift.operators.lineage import staged
from logsift.plans.current import CURRENT_ROWS_SQL, ROUTE_SQL, count_rows, current, with_route

CAUSES = ("ip", "route", "status_code", "browser", "device")
SUBSETS = tuple(names for n in range(1, len(CAUSES) + 1) for names in combinations(CAUSES, n))


def jumps(days: DataFrame, times: float = 2, least: int = 20) -> DataFrame:
    """Days with more than ``times`` the rows of the same source a week before
    and at least ``least`` more, with their ``rise``, from (source, log_date, rows)."""
    before = days.select("source", F.date_add("log_date", 7).alias("log_date"), F.col("rows").alias("rows_before"))
    rise = F.col("rows") - F.col("rows_before")
    return days.join(before, ["source", "log_date"]).where((F.col("rows") > times * F.col("rows_before")) & (rise >= least)).select("source", "log_date", rise.alias("rise"))


def causes_of_jumps(rows: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Groups of equal values in any of ``CAUSES`` that make up at least
    ``least_share`` of a jump, from rows with source, log_date and ``CAUSES``.

    A group with that share has at least as many requests, and so has each of its
    values alone.  Other values are therefore set aside before any combination is
    counted: at most ``2 / least_share`` per column and jump stay, as a jump more
    than doubles the traffic."""
    found = staged(jumps(rows.groupBy("source", "log_date").agg(count_rows().alias("rows"))), "jumps")
    own, before = (
        F.struct(F.date_sub("log_date", days).alias("day"), F.lit(now).alias("now")) for days, now in ((0, 1), (7, 0))
    )
    sides = found.select("source", F.col("log_date").alias("jump"), "rise", F.explode(F.array(own, before)).alias("side")).select("source", F.col("side.day").alias("log_date"), "jump", "rise", "side.now")
    compared = rows.join(broadcast_if_small(sides), ["source", "log_date"]).select("source", "jump", "rise", "now", *CAUSES)

    each = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("value")) for c in CAUSES])
    single = compared.where("now = 1").select("source", "jump", "rise", F.explode(each).alias("c")).groupBy("source", "jump", "rise", "c.cause", "c.value").agg(count_rows().alias("n"))
    frequent = single.where(F.col("n") / F.col("rise") >= least_share).groupBy("source", "jump").agg(
        *[F.collect_list(F.when(F.col("cause") == c, F.struct("value"))).alias(f"_{c}") for c in CAUSES]
    )
    # A kept value is wrapped, so that NULL as a value differs from one set aside.
    marked = compared.join(broadcast_if_small(staged(frequent, "frequent")), ["source", "jump"]).select(
        "source", "jump", "rise", "now", *[F.when(F.array_contains(f"_{c}", F.struct(F.col(c).alias("value"))), F.struct(F.col(c).alias("value"))).alias(c) for c in CAUSES]
    )
    patterns = marked.groupBy("source", "jump", "rise", *CAUSES).agg(F.sum("now").alias("requests"), F.sum(1 - F.col("now")).alias("requests_before"))

    def group(names):
        whole = F.lit(True)
        for c in names:
            whole = whole & F.col(c).isNotNull()
        values = [(F.col(c)["value"] if c in names else F.lit(None).cast("string")).alias(c) for c in CAUSES]
        return F.when(whole, F.struct(F.lit(",".join(names)).alias("grouped_by"), *values))

    groups = patterns.select("source", "jump", "rise", "requests", "requests_before", F.explode(F.array_compact(F.array(*map(group, SUBSETS)))).alias("g"))
    totals = groups.groupBy("source", F.col("jump").alias("log_date"), "rise", "g").agg(F.sum("requests").alias("requests"), F.sum("requests_before").alias("requests_before"))
    share = (F.col("requests") - F.col("requests_before")) / F.col("rise")
    return totals.where(share >= least_share).select("source", "log_date", "g.*", "requests", "requests_before", share.alias("share"))


def traffic_jump_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day with over twice the requests of a week before, the addresses,
    routes, status codes, browsers, devices and their combinations that make up
    at least a tenth of the rise."""
    return causes_of_jumps(with_route(current(spark, tables_dir)).select("source", "log_date", *CAUSES))


TRAFFIC_JUMP_CAUSES_SQL = CURRENT_ROWS_SQL + f""",
r as (select source, log_date::DATE as log_date, ip, {ROUTE_SQL} as route, status_code, browser, device from cur),
d as (select source, log_date, count(*) as n from r group by all),
j as (select a.source, a.log_date, a.n - b.n as rise from d a join d b on a.source = b.source and a.log_date = b.log_date + 7
      where a.n > 2 * b.n and a.n >= b.n + 20),
s as (select j.source, j.log_date, j.rise, r.log_date = j.log_date as is_new, ip, route, status_code, browser, device
      from r join j on r.source = j.source and r.log_date in (j.log_date, j.log_date - 7)),
g as (select source, log_date, rise, grouping(ip, route, status_code, browser, device) as without, ip, route, status_code, browser, device,
             count(*) filter (is_new) as requests, count(*) filter (not is_new) as requests_before
      from s group by source, log_date, rise, cube (ip, route, status_code, browser, device))
select source, log_date, concat_ws(',', {", ".join(f"case when without & {16 >> i} = 0 then '{c}' end" for i, c in enumerate(CAUSES))}) as grouped_by,
       ip, route, status_code, browser, device, requests::BIGINT as requests, requests_before::BIGINT as requests_before,
       (requests - requests_before) / rise as share
from g where without < 31 and (requests - requests_before) / rise >= 0.1
"""
