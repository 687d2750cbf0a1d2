"""Row filters of the curation and profiling steps.

All comparisons are exact: case-sensitive and without trimming.  A NULL
value is treated as missing, never as a match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.agent import ALLOWED_BROWSERS

KNOWN_PROTOCOLS = ("HTTP/1.0", "HTTP/1.1")


def valid_condition(strict: bool = False) -> Column:
    """A time (not '-') or a recognised protocol; both with ``strict``."""
    has_time = F.coalesce(F.col("time") != "-", F.lit(False))
    known = F.coalesce(F.col("protocol").isin(*KNOWN_PROTOCOLS), F.lit(False))
    return (has_time & known) if strict else (has_time | known)


def curation_condition(exclude_devices: Iterable[str] = (), strict: bool = False) -> Column:
    """The curation job's row rules together: valid, device not excluded,
    browser allowed and OS known.  Never NULL."""
    cond = valid_condition(strict)
    exclude = tuple(exclude_devices)
    if exclude:
        cond = cond & ~F.coalesce(F.col("device").isin(*exclude), F.lit(False))
    cond = cond & F.coalesce(F.col("browser").isin(*ALLOWED_BROWSERS), F.lit(False))
    return cond & F.coalesce(F.col("os") != "Other", F.lit(False))


def filter_valid(df: DataFrame, strict: bool = False) -> DataFrame:
    """Keeps rows with a time (not '-') or a recognised protocol; with
    ``strict`` both are required.  A time in another format still passes."""
    return df.where(valid_condition(strict))


def filter_devices(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Drops rows whose device is in ``exclude``; nothing when it is empty."""
    exclude = tuple(exclude)
    if not exclude:
        return df
    return df.where(~F.coalesce(F.col("device").isin(*exclude), F.lit(False)))


def filter_browsers(df: DataFrame, allow: Iterable[str] = ALLOWED_BROWSERS) -> DataFrame:
    """Keeps rows whose browser is on the allow-list."""
    return df.where(F.col("browser").isin(*tuple(allow)))


def filter_known_os(df: DataFrame) -> DataFrame:
    """Keeps rows whose os is not 'Other'."""
    return df.where(F.col("os") != "Other")


def filter_authenticated(df: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Keeps rows of signed-in users: the user is neither NULL nor '-'."""
    return df.where(F.col(user_col) != "-")


def exclude_browsers(df: DataFrame, deny: Iterable[str] = ("Electron",)) -> DataFrame:
    """Drops rows whose browser is in ``deny``."""
    return df.where(~F.coalesce(F.col("browser").isin(*tuple(deny)), F.lit(False)))


def select_class(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keeps rows in one class, such as device 'Other'."""
    return df.where(F.col(col) == value)


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Keeps rows where ``col`` is neither NULL nor exactly '-'."""
    return df.where(F.col(col) != "-")
