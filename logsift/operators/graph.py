"""Graph algorithms as iterated DataFrame joins and aggregates.

Both algorithms keep one small state row per node, checkpointed as they go,
and touch the edges only through joins and partial-then-final aggregates.  A
hub with very many edges (a shared gateway address) is reduced by the partial
aggregate, and its joins are split by adaptive execution.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.lineage import cut


ROWS_PER_PARTITION = 1_000_000
#: Edges that one task can unite in memory.
EDGES_PER_TASK = 500_000


def _partitions(df: DataFrame, rows: int) -> int:
    """Partitions for a graph of ``rows`` edges: about a million edges each,
    at most the session's shuffle partitions, at least one."""
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(most, -(-rows // ROWS_PER_PARTITION)))


def _unite(batches):
    """Union-find over the edges of one task: each node with a representative."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for batch in batches:
        kind = batch.column(0).type
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parent[root(a)] = root(b)
    if parent:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parent), kind), pa.array([root(x) for x in list(parent)], kind)], ["src", "to"]
        )


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", one_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Components of an undirected graph, one row per node of ``edges``:
    ``node`` and ``component``, the least node of its component.

    Randomised contraction: every round each node joins the neighbour (or
    itself) with the least random rank of that round, and edges are rewritten
    between the joined nodes.  A constant share of the nodes disappears per
    round on average, so rounds grow with the logarithm of the node count
    however long a chain is, and a hub's edges are reduced by partial
    aggregates before any shuffle.  Once at most ``one_task`` edges are left,
    one task unites them, which gives the same result as further rounds.
    Edges with a NULL end are ignored; a loop only makes its node known.
    """
    edges = cut(
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where("src is not null and dst is not null")
        .distinct()
    )
    labels = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("at", F.col("node"))
    edges, turn = edges.where("src <> dst"), 0
    while (left := edges.count()) > one_task:
        turn += 1
        both = edges.union(edges.select("dst", "src"))
        nearest = both.groupBy("src").agg(F.min(_ranked("dst", turn)).alias("best"))
        joins = cut(nearest.select("src", F.least("best", _ranked("src", turn))["to"].alias("to")))
        one = joins.select("src", F.col("to").alias("a"))
        two = joins.select(F.col("src").alias("dst"), F.col("to").alias("b"))
        ends = edges.join(one, "src").join(two, "dst").where("a <> b")
        edges = cut(ends.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
        labels = cut(_relabelled(labels, joins))
    if left:
        kind = edges.schema["src"].dataType.simpleString()
        labels = _relabelled(labels, edges.repartition(1).mapInArrow(_unite, f"src {kind}, to {kind}"))
    labels = cut(labels)
    least = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(least, "at").select("node", "component")


def _ranked(node: str, turn: int):
    """``node`` behind its random rank in this round."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("to"))


def _relabelled(labels: DataFrame, joins: DataFrame) -> DataFrame:
    moved = joins.select(F.col("src").alias("at"), "to")
    return labels.join(moved, "at", "left").select("node", F.coalesce("to", "at").alias("at"))


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 500,
    check_every: int = 3,
) -> DataFrame:
    """PageRank with weighted edges and dangling mass spread evenly.

    ``edges`` has one row per unit of weight from ``src`` to ``dst``
    (self-loops count).  Ranks solve
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N)``, where ``W(u)`` is
    u's out-weight and ``D`` the rank of nodes without out-edges; they sum
    to 1.

    The rounds iterate ``x = (1-d)/N + d * P'x`` with the dangling mass left
    out; its fixed point is a multiple of ``r``, so ``r = x / sum(x)``.  With
    no per-round scalar, ``check_every`` rounds chain lazily into one plan,
    one shuffle each (contributions and a zero per node, summed per node);
    then the state is checkpointed and its relative L1 change tested against
    ``tolerance``.  Short chains run fastest, since adaptive execution
    re-plans the whole chain after each stage.
    """
    weights = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    pairs = cut(weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    parts = _partitions(edges, pairs.count())
    # The transitions are partitioned by source once; each round moves only
    # the rank vector to them (or broadcasts it when Spark finds it small).
    transitions = cut(pairs.repartition(parts, "src"))
    nodes = cut(
        transitions.select(F.col("src").alias("node"))
        .union(transitions.select(F.col("dst").alias("node")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    zeros = nodes.select("node", F.lit(0.0).alias("c"))
    x = cut(nodes.select("node", F.lit(1.0 / n).alias("x")))
    for _ in range(0, max_rounds, check_every):
        state = x
        for _ in range(check_every):
            ranks = state.select(F.col("node").alias("src"), "x").repartition(parts, "src")
            flow = transitions.join(ranks, "src").select(
                F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("c")
            )
            state = flow.unionByName(zeros).groupBy("node").agg(
                (F.lit(teleport) + F.lit(damping) * F.sum("c")).alias("x")
            )
        state = cut(state)
        stats = (
            state.join(x.withColumnRenamed("x", "_old"), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("_old"))), F.sum("x"))
            .first()
        )
        x = state
        if stats[0] <= tolerance * stats[1]:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
