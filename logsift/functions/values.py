"""Column expressions that read and type single values of a request.

Every reader is total: a value that does not have the expected form becomes
NULL instead of raising, whatever the session's ANSI setting, and times are
read as wall-clock ``TIMESTAMP_NTZ`` so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "-"

# English month abbreviations as written in the log's time field.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# dd/MMM/yyyy:HH:mm:ss with a capitalised English month and a 24-hour clock.
LOG_TIME_PATTERN = (
    r"\A[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
DIGITS_PATTERN = r"\A[0-9]+\z"
DECIMAL_PATTERN = r"\A(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

# A '/'-separated segment made only of ASCII digits.
_DIGIT_SEGMENT = r"(?<![^/])[0-9]+(?![^/])"


def log_time(time: Column) -> Column:
    """Read ``dd/MMM/yyyy:HH:mm:ss`` as TIMESTAMP_NTZ; any other form, an
    impossible date, '-' or NULL gives NULL."""
    def part(pos: int, n: int) -> Column:
        return F.substring(time, pos, n).cast("int")

    month_number = F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))])
    stamp = F.try_make_timestamp_ntz(
        part(8, 4),
        month_number[F.substring(time, 4, 3)],
        part(1, 2),
        part(13, 2),
        part(16, 2),
        part(19, 2),
    )
    return F.when(time.rlike(LOG_TIME_PATTERN), stamp)


def time_is_bad(time: Column) -> Column:
    """A time that is present (not NULL, not '-') but cannot be read."""
    return time.isNotNull() & (time != MISSING) & log_time(time).isNull()


def byte_size(bytesize: Column) -> Column:
    """'-' gives 0, ASCII digits that fit in 64 bits give their value,
    anything else gives NULL."""
    return F.when(bytesize == MISSING, F.lit(0).cast("bigint")).when(
        bytesize.rlike(DIGITS_PATTERN), bytesize.try_cast("bigint")
    )


def bytesize_is_bad(bytesize: Column) -> Column:
    return bytesize.isNotNull() & (bytesize != MISSING) & byte_size(bytesize).isNull()


def processing_seconds(processing_time: Column) -> Column:
    """A plain decimal number such as '0.250' gives its value, else NULL."""
    return F.when(processing_time.rlike(DECIMAL_PATTERN), processing_time.try_cast("double"))


def processing_time_is_bad(processing_time: Column) -> Column:
    return (
        processing_time.isNotNull()
        & (processing_time != MISSING)
        & processing_seconds(processing_time).isNull()
    )


def user_id(email: Column) -> Column:
    """The e-mail text before its first '@'; a value without '@' is kept whole."""
    return F.substring_index(email, "@", 1)


def is_present(value: Column) -> Column:
    """Holds a value: not NULL and not the missing marker '-'."""
    return F.coalesce(value != MISSING, F.lit(False))


def route(url: Column) -> Column:
    """Path of a url up to its first '?', with all-digit segments as ':id'."""
    path = F.substring_index(url, "?", 1)
    return F.regexp_replace(path, _DIGIT_SEGMENT, ":id")


def route_of_path(path: Column) -> Column:
    """Path up to its first '?' or '#', with all-digit segments as ':id'."""
    cut = F.substring_index(F.substring_index(path, "?", 1), "#", 1)
    return F.regexp_replace(cut, _DIGIT_SEGMENT, ":id")


def referer_host(referer: Column) -> Column:
    """Lower-cased host of a referer that contains '://', else NULL."""
    after = F.substring(referer, F.instr(referer, "://") + 3, 1 << 30)
    host = F.regexp_extract(after, r"\A([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(referer.contains("://"), lowered)


def referer_path(referer: Column) -> Column:
    """Text of a referer after its host, or '/' if nothing follows; NULL when
    the referer has no '://'."""
    after = F.substring(referer, F.instr(referer, "://") + 3, 1 << 30)
    rest = F.regexp_extract(after, r"(?s)\A[^/]*(.*)", 1)
    return F.when(referer.contains("://"), F.when(rest == "", F.lit("/")).otherwise(rest))


def source_of_path(file_path: Column) -> Column:
    """'web' from 'web_log/log_01/access_2025-01-06.txt': the text before
    '_log/', from the start of that path segment (so a full URI such as
    'hdfs://nn/logs/web_log/...' also gives 'web')."""
    before = F.substring_index(file_path, "_log/", 1)
    return F.when(file_path.contains("_log/"), F.substring_index(before, "/", -1))


def batch_of_path(file_path: Column) -> Column:
    """'01' from 'web_log/log_01/access_2025-01-06.txt'."""
    return F.nullif(F.regexp_extract(file_path, r"_log/log_([^/]+)/", 1), F.lit(""))


def date_of_path(file_path: Column) -> Column:
    """DATE from the 'access_<YYYY-MM-DD>.txt' name of a daily file."""
    text = F.regexp_extract(file_path, r"access_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt\z", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, zone-free."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """A TIMESTAMP_NTZ truncated to a whole multiple of ``seconds`` (minute,
    five minutes, hour ...), computed without any time zone."""
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(ts), F.lit(seconds * 1_000_000)), ts)


def week_start(day: Column) -> Column:
    """The Monday on or before a DATE."""
    return F.date_sub(day, F.weekday(day))
