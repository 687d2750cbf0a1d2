"""User-agent enrichment: browser, os and device columns for a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.agent import agent_labels, browser, device, operating_system


def enrich_user_agent(df: DataFrame, agent: str = "user_agent", keep_raw: bool = False) -> DataFrame:
    """Appends browser, os and device.  The labels come from one generator
    over a single struct, so filters on them do not re-run the rule chains."""
    out = df.select("*", F.inline(F.array(agent_labels(F.col(agent)))))
    return out if keep_raw else out.drop(agent)


def enrich_groups(groups: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Appends browser, os and device to aggregated rows that include the agent.
    Each distinct agent is labelled once, however many groups it is in; an agent
    must be in no more groups than one row can hold."""
    others = F.collect_list(F.struct(*[c for c in groups.columns if c != agent])).alias("_groups")
    labelled = groups.groupBy(agent).agg(others).select(agent, "_groups", F.inline(F.array(agent_labels(F.col(agent)))))
    return labelled.select(agent, "browser", "os", "device", F.inline("_groups"))


def with_browser(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    return df.withColumn("browser", browser(F.col(agent)))


def with_os(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    return df.withColumn("os", operating_system(F.col(agent)))


def with_device(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    return df.withColumn("device", device(F.col(agent)))
