"""What the logs say about the site itself: links to missing pages, searches,
and which parts of its paths vary.

Functions take ``(spark, tables_dir)`` and read current curated rows; ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.lineage import staged
from logsift.plans.current import CURRENT_ROWS_SQL, count_rows, current, signed_in


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that led to a missing page at least once: the page that holds the
    link, its target, how often it was followed and how often in vain."""
    rows = current(spark, tables_dir).where(F.col("referer").contains("://") & F.col("url").isNotNull())
    missing = F.col("status_code") == "404"
    links = rows.groupBy("source", F.regexp_replace("referer", r"(?s)[?#].*", "").alias("page"), F.substring_index("url", "?", 1).alias("target"))
    return links.agg(
        count_rows().alias("requests"), F.count(F.when(missing, 1)).alias("not_found"), F.max(F.when(missing, F.col("datetime"))).alias("last_not_found")
    ).where("not_found > 0")


BROKEN_LINKS_SQL = CURRENT_ROWS_SQL + """
select source, regexp_replace(referer, '[?#].*', '', 's') as page, split_part(url, '?', 1) as target, count(*)::BIGINT as requests,
       count(*) filter (status_code = '404')::BIGINT as not_found, max(datetime) filter (status_code = '404') as last_not_found
from cur where contains(referer, '://') and url is not null group by all having not_found > 0
"""


def search_term(link: Column) -> Column:
    """The decoded, trimmed and lower-cased text of the first parameter ``q`` of
    a url; null if it has none.  A stray ``%`` stays, and text whose bytes are
    not UTF-8 stays undecoded."""
    query = F.substring_index(F.when(link.contains("?"), F.regexp_replace(link, r"(?s)\A[^?]*\?", "")), "#", 1)
    raw = F.substring(F.get(F.filter(F.split(query, "&"), lambda p: p.startswith("q=")), F.lit(0)), 3, 1 << 30)
    escaped = F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25")
    # Decoding puts U+FFFD for bytes that are not UTF-8; one that was there before proves nothing.
    checked = F.try_url_decode(F.regexp_replace(escaped, "(?i)%EF%BF%BD|�", "x"))
    text = F.when(checked.contains("�"), raw).otherwise(F.try_url_decode(escaped))
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term: searches on the site, the signed-in users who made them,
    and requests that arrived from a search for it elsewhere."""
    rows = current(spark, tables_dir).where(F.col("url").contains("q=") | F.col("referer").contains("q="))
    person = F.when(signed_in(), F.col("email"))
    here, there = (F.struct(search_term(F.col(c)).alias("term"), F.lit(c == "url").alias("here")) for c in ("url", "referer"))
    uses = rows.select(person.alias("email"), F.explode(F.array(here, there)).alias("s")).select("email", "s.*").where("term is not null")
    # Searches of one user are counted first, which leaves users to count as rows.
    per_user = uses.groupBy("term", F.when(F.col("here"), F.col("email")).alias("email")).agg(F.count(F.when(F.col("here"), 1)).alias("site"), F.count(F.when(~F.col("here"), 1)).alias("arrived"))
    return per_user.groupBy("term").agg(F.sum("site").alias("site_searches"), F.count("email").alias("searchers"), F.sum("arrived").alias("arrivals"))


def settle_templates(paths: DataFrame, least_rows: int = 10, least_share: float = 0.01) -> DataFrame:
    """The template of each path, from (source, path, requests).

    Segments are settled from left to right.  Among requests of a source whose
    earlier segments were settled alike, a segment stays if ``least_rows`` of them
    and ``least_share`` of them have it, else it becomes ``:any``.

    A path is done once it ends, or once fewer than ``least_rows`` requests share
    its settled part: nothing after it can stay.  So there are as many rounds as
    frequent paths have segments, however long a rare one is."""
    open_paths = paths.select("source", "requests", F.split("path", "/").alias("rest"), F.array().cast("array<string>").alias("settled"))
    done = []
    while True:
        same = ["source", "settled"]
        segment = F.col("rest")[0]
        counts = open_paths.groupBy(*same, segment.alias("segment")).agg(F.sum("requests").alias("n"))
        totals = counts.groupBy(*same).agg(F.sum("n").alias("total"))
        stays = counts.join(totals, same).where((F.col("n") >= least_rows) & (F.col("n") / F.col("total") >= least_share) & (F.col("segment") != ":any"))
        stays = stays.select(*same, "segment", F.lit(True).alias("stays"))
        joined = open_paths.withColumn("segment", segment).join(stays, [*same, "segment"], "left")
        settled = F.concat("settled", F.array(F.when(F.col("stays"), F.col("segment")).otherwise(":any")))
        moved = joined.select("source", "requests", F.expr("slice(rest, 2, size(rest))").alias("rest"), settled.alias("settled"))
        groups = moved.where("size(rest) > 0").groupBy(*same).agg((F.sum("requests") >= least_rows).alias("open"))
        moved = staged(moved.join(groups, same, "left").withColumn("open", F.coalesce("open", F.lit(False)) & (F.size("rest") > 0)), "segments")
        varied = F.concat("settled", F.transform("rest", lambda _: F.lit(":any")))
        done.append(moved.where("not open").select("source", F.array_join(varied, "/").alias("template"), "requests"))
        open_paths = moved.where("open").drop("open")
        if open_paths.isEmpty():
            return reduce(DataFrame.union, done)


def learn_route_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the url paths with the parts that vary (ids, hashes, file
    names) written as ``:any``, with their requests and distinct paths."""
    rows = current(spark, tables_dir).where(F.col("url").isNotNull() & (F.col("url") != "-"))
    paths = staged(rows.groupBy("source", F.substring_index("url", "?", 1).alias("path")).agg(count_rows().alias("requests")), "paths")
    return settle_templates(paths).groupBy("source", "template").agg(F.sum("requests").alias("requests"), count_rows().alias("paths"))
