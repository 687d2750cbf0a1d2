"""URL filtering by rules and by trust that spreads over the link graph.

Rules name hosts and path prefixes to allow or block.  Pages that no rule
covers are judged by their host: trust spreads from hosts the rules allow
along links, distrust from hosts they block against the links (who links to
bad hosts is suspect), and a host with clearly more distrust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import stored
from logsift.operators.lineage import cut
from logsift.sources.tables import read_table

#: (verdict, host, path): the host and its subdomains, paths that start so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.85
#: A power iteration ends when less than this share of all rank still moves.
TOLERANCE = 1e-4
#: A host is blocked if its distrust is this many times its trust.
THRESHOLD = 1.0

_A_TO_Z = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    folded; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *_A_TO_Z)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` (host, path) with the longest fitting ``rule`` and its verdict
    ``ruled``; both null if none fits.  Of equally long rules a block wins."""
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0] != "block", r[1]))
    fits = [
        ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path) for _, host, path in ranked
    ]
    pick = lambda values: F.coalesce(*[F.when(fit, F.lit(v)) for fit, v in zip(fits, values, strict=True)], F.lit(None).cast("string"))
    return pages.withColumn("rule", pick([h + p for _, h, p in ranked])).withColumn("ruled", pick([v for v, _, _ in ranked]))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, ``src``, ``dst`` and their number ``n``,
    from the absolute and scheme-relative links of ``html``."""
    links = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^\s"'>]+)"""), F.lit(1))
    found = pages.select(F.col("host").alias("src"), F.explode(links).alias("link"))
    full = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    ends = found.select("src", host_of(full).alias("dst")).where("src <> '' and dst <> '' and src <> dst")
    return ends.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``host`` and ``rank``, for ``seeds`` (host, weight)
    that share a restart weight of 1 and links (src, dst, n).

    Rank that reaches a host without links is lost, which leaves the order of
    hosts as it is.  What still moves shrinks by ``damping`` each round, so the
    number of rounds follows from ``tolerance``.  Hosts out of reach are left
    out; without seeds the result is empty."""
    total = seeds.agg(F.sum("weight")).first()[0] or 0.0
    moving = cut(seeds.select("host", (F.col("weight") * (1 - damping) / (total or 1.0)).alias("rank")).where("rank > 0"))
    outgoing = links.groupBy("src").agg(F.sum("n").alias("all"))
    shares = cut(links.join(outgoing, "src").select("src", "dst", (F.col("n") / F.col("all") * damping).alias("share")))
    rank, left = moving, 1.0
    while left > tolerance and not moving.isEmpty():
        step = moving.join(shares, moving["host"] == shares["src"]).groupBy(F.col("dst").alias("host"))
        moving = cut(step.agg(F.sum(F.col("rank") * F.col("share")).alias("rank")))
        rank = cut(rank.union(moving).groupBy("host").agg(F.sum("rank").alias("rank")))
        left *= damping
    return rank


def host_trust(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from ruled pages and links.

    A host seeds trust by the share of its pages that rules allow, and
    distrust by the share that rules for whole hosts block; a rule against one
    path does not condemn the host."""
    share = lambda fits: F.avg(F.when(fits, 1.0).otherwise(0.0))
    allowed, ruled = F.col("ruled") == "allow", F.col("ruled") == "block"
    outright = ruled & (F.substring_index("rule", "/", 1) == F.expr("left(rule, length(rule) - 1)"))
    hosts = cut(pages.where("host <> ''").groupBy("host").agg(share(allowed).alias("allow"), share(outright).alias("block")))
    trust = spread(links, hosts.select("host", F.col("allow").alias("weight")))
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = spread(back, hosts.select("host", F.col("block").alias("weight")))
    both = trust.select("host", F.col("rank").alias("trust")).join(distrust.select("host", F.col("rank").alias("distrust")), "host", "full")
    return both.na.fill(0.0, ["trust", "distrust"])


def judge(pages: DataFrame, rules=RULES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per page (page_id, url, html): ``host``, ``path``, ``rule``,
    ``verdict``, ``trust`` and ``distrust``.

    The rule's verdict stands; without a rule, a page is blocked if its host's
    distrust is above ``threshold`` times its trust.  A null url, or one
    without a host, fits no rule and is allowed.  Null html has no links.
    Repeated rows are judged alike, and other columns are ignored."""
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    links = cut(host_links(placed))
    ruled = with_rule(placed.drop("html"), rules)
    known = host_trust(ruled, links)
    graph = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return ruled.join(known, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", graph).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by the address rules and their hosts' standing."""
    return judge(read_table(spark, tables_dir, "pages", ("page_id", "url", "html")))
