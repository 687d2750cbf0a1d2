"""Sizing reports: requests served at once, and log volume in the coming weeks.

Functions take ``(spark, tables_dir)``; ``*_SQL`` constants state the same
results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions import values as V
from logsift.operators.lineage import staged
from logsift.sources import tables

#: Stretches of time that are swept by one task each.
SWEPT_SECONDS = 3600
#: Longer requests count as this long, which keeps times in range.
LONGEST_SECONDS = 10**12
DURATION_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def _whole_seconds(duration: Column) -> Column:
    """Decimal seconds rounded up.  Requests start at whole seconds, so those in
    flight at any start are the same."""
    whole = F.coalesce(F.substring_index(duration, ".", 1).try_cast("bigint"), F.lit(LONGEST_SECONDS))
    rounded = whole + duration.rlike(r"\.[0-9]*[1-9]").cast("int")
    return F.when(duration.rlike(DURATION_PATTERN), F.least(rounded, F.lit(LONGEST_SECONDS)))


def running_totals(events: DataFrame, key: str, at: str, change: str, width: int) -> DataFrame:
    """``events`` (one row per ``key`` and whole number ``at``) with ``total``: the
    sum of ``change`` up to and including each row.

    Totals run inside stretches of ``width``, which are independent tasks; the
    sum of all earlier stretches is added from a table with a row per stretch."""
    stretch = F.floor(F.col(at) / width)
    before = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy(F.col(key).alias("_key"), stretch.alias("_stretch")).agg(F.sum(change).alias("_sum"))
        .select("_key", "_stretch", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    )
    inside = Window.partitionBy(key, "_inside").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn("_inside", stretch).withColumn("_running", F.sum(change).over(inside))
    same = running[key].eqNullSafe(carried["_key"]) & (running["_inside"] == carried["_stretch"])
    return running.join(carried, same).withColumn("total", F.col("_running") + F.col("_carried")).select(*events.columns, "total")


def peak_requests_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and calendar day: the most requests in flight at the start of
    any request of that day, and the earliest time with that number.  Requests
    that started on earlier days count while they last.

    Starts and ends are summed per second before anything is sorted, so the
    sweep depends on the time span, not on the number of requests."""
    rows = tables.parsed_requests(spark, tables_dir).select("file_path", "time", "processing_time")
    start = F.floor(V.epoch_micros(V.log_time(F.col("time"))) / 1_000_000)
    spans = rows.select(V.source_of_path(F.col("file_path")).alias("source"), start.alias("start"), _whole_seconds(F.col("processing_time")).alias("lasts"))
    spans = spans.where((F.col("lasts") > 0) & F.col("start").isNotNull())
    ends = F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")), F.struct((F.col("start") + F.col("lasts")).alias("second"), F.lit(-1).alias("change"))
    )
    events = spans.select("source", F.explode(ends).alias("e")).groupBy("source", "e.second").agg(
        F.sum("e.change").alias("change"), F.max("e.change").alias("starts")
    )
    swept = running_totals(events, "source", "second", "change", SWEPT_SECONDS).where("starts = 1")
    at = F.timestamp_add("SECOND", F.col("second"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return swept.groupBy("source", F.to_date(at).alias("day")).agg(
        F.max("total").alias("peak"), F.min_by(at, F.struct(-F.col("total"), F.col("second"))).alias("peak_at")
    )


PEAK_REQUESTS_IN_FLIGHT_SQL = r"""
with r as (
    select split_part(file_path, '_log/', 1) as source, try_strptime(time, '%d/%b/%Y:%H:%M:%S') as t, processing_time::DOUBLE as lasts
    from parsed_requests
    where regexp_full_match(time, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      and regexp_full_match(processing_time, '[0-9]+([.][0-9]+)?')
),
e as (
    select source, t, 1 as change from r where lasts > 0 and t is not null
    union all select source, t + to_microseconds(round(lasts * 1000000)::BIGINT), -1 from r where lasts > 0 and t is not null
),
s as (select source, t, change, sum(change) over (partition by source order by t range between unbounded preceding and current row) as n from e)
select source, t::DATE as day, max(n)::BIGINT as peak, arg_min(t, (-n, t)) as peak_at from s where change = 1 group by all
"""


def daily_volumes(lines: DataFrame) -> DataFrame:
    """Rows and text bytes per source and date of the daily file, as ``source``,
    ``day``, ``measure`` (lines or bytes) and ``volume``."""
    path = F.col("file_path")
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value").cast("long")).alias("bytes"))
    named = per_file.select(V.source_of_path(path).alias("source"), V.date_of_path(path).alias("day"), "lines", "bytes").where("source is not null and day is not null")
    return named.groupBy("source", "day").agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")).unpivot(["source", "day"], ["lines", "bytes"], "measure", "volume")


def forecast(volumes: DataFrame, first: dt.date, days: int = 14, weeks: int = 8) -> DataFrame:
    """``predicted`` volume per source and measure for ``days`` days from
    ``first``, learned from the ``weeks`` weeks before it.

    Growth is the median slope between any two days that fall on the same weekday,
    and a weekday's level is its median without that growth, so one storm moves
    neither.  Days without volume count as 0, a weekday not seen
    yet is like the median day, and predictions are never negative.  All inputs
    here have one row per source and day."""
    keys, start = ["source", "measure"], F.lit(first)
    known = volumes.where(F.col("day") < start)
    since = F.greatest(F.min("day"), F.date_sub(start, 7 * weeks))
    calendar = known.groupBy(*keys).agg(since.alias("since")).select(*keys, F.explode(F.sequence("since", F.date_sub(start, 1))).alias("day"))
    past = calendar.join(known, [*keys, "day"], "left").select(
        *keys, F.datediff("day", start).alias("at"), F.weekday("day").alias("weekday"), F.coalesce("volume", F.lit(0)).alias("volume")
    )
    past = staged(past, "volumes")
    profile = past.groupBy(*keys, "weekday").agg(F.median("volume").alias("typical"))
    seasonal = past.join(profile, [*keys, "weekday"])
    later = past.select(*keys, "weekday", F.col("at").alias("later_at"), F.col("volume").alias("later_volume"))
    growth = (F.col("later_volume") - F.col("volume")) / (F.col("later_at") - F.col("at")) / F.col("typical")
    slope = seasonal.where("typical > 0").join(later, [*keys, "weekday"]).where("later_at > at").groupBy(*keys).agg(F.median(growth).alias("slope"))
    daily = F.coalesce("slope", F.lit(0.0)) * F.col("typical")
    base = seasonal.join(slope, keys, "left").groupBy(*keys, "weekday", daily.alias("daily")).agg(F.median(F.col("volume") - daily * F.col("at")).alias("base"))
    ahead = past.groupBy(*keys).agg(F.median("volume").alias("median_day")).withColumn("day", F.explode(F.sequence(start, F.date_add(start, days - 1))))
    ahead = ahead.withColumn("weekday", F.weekday("day")).join(base, [*keys, "weekday"], "left")
    predicted = F.coalesce(F.col("base") + F.col("daily") * F.datediff("day", start), "median_day")
    return ahead.select(*keys, "day", F.greatest(predicted, F.lit(0.0)).cast("double").alias("predicted"))


def daily_volume_forecast(spark: SparkSession, tables_dir: str, first: str = "2025-03-03", days: int = 14) -> DataFrame:
    """Log lines and bytes that each source will write per day in the two weeks
    from ``first``, learned from files dated before it."""
    lines = tables.access_lines(spark, tables_dir).select("file_path", "value")
    predicted = forecast(daily_volumes(lines), dt.date.fromisoformat(first), days)
    of = lambda measure: F.max(F.when(F.col("measure") == measure, F.col("predicted"))).alias(f"predicted_{measure}")
    return predicted.groupBy("source", "day").agg(of("lines"), of("bytes"))
