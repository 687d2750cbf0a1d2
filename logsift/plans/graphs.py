"""Graph reports: shared-address user groups and route importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.operators.graph import connected_components, pagerank
from logsift.operators.runs import current_rows
from logsift.sources import tables

#: Marks addresses among the nodes; it sorts after every e-mail character, so
#: a component's least node is always an e-mail.
ADDRESS = "\U0010ffff"


def shared_ip_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of signed-in users connected through client addresses they
    share, directly or in a chain.  group_id is the least e-mail of the
    group and group_size its number of users; a user with no shared address
    is a group of one.  Large gateways legitimately merge many users."""
    parsed = tables.parsed_requests(spark, tables_dir).where(V.is_present(F.col("email")))
    seen = F.when(V.is_present(F.col("ip")), F.concat(F.lit(ADDRESS), "ip"))
    links = parsed.select("email", F.coalesce(seen, "email").alias("hub"))
    comp = connected_components(links, "email", "hub").where(~F.col("node").startswith(ADDRESS))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("email"), F.col("component").alias("group_id"), "group_size"
    )


def page_rank_by_referer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each route in the navigation graph of referer-to-url
    transitions of current curated requests (PageRank, damping 0.85)."""
    current = current_rows(tables.curated_requests(spark, tables_dir))
    moves = current.where(F.col("referer").contains("://") & F.col("url").isNotNull()).select(
        V.route_of_path(V.referer_path(F.col("referer"))).alias("src"),
        V.route_of_path(F.col("url")).alias("dst"),
    )
    ranks = pagerank(moves)
    return ranks.select(F.col("node").alias("route"), F.col("rank").alias("rank_score"))
