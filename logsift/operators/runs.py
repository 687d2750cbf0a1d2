"""Current rows of curated output.

A daily file, identified by ``(source, log_date)``, may have been curated
several times; each run wrote its own copy.  The current copy is the run with
the greatest ``written_at``, ties broken by the greatest ``run_id``.  Rows of
earlier runs are stale; identical rows inside the current run are separate,
legitimate requests and are all kept.

The latest run per file comes from a partial-then-final aggregate (one row per
file), which is broadcast behind a size check and semi-joined to the rows.  No
window runs over a daily file, so one very large file never lands in a single
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import broadcast_if_small, null_safe_keys

FILE_KEYS = ("source", "log_date")


def latest_runs(curated: DataFrame) -> DataFrame:
    """One row per daily file: source, log_date, run_id, written_at of its latest run."""
    return (
        curated.groupBy(*FILE_KEYS)
        .agg(F.max(F.struct("written_at", "run_id")).alias("latest"))
        .select(*FILE_KEYS, "latest.run_id", "latest.written_at")
    )


def current_rows(curated: DataFrame) -> DataFrame:
    """Rows of the latest run of each daily file, with all columns kept."""
    latest = broadcast_if_small(latest_runs(curated).select(*FILE_KEYS, "run_id"))
    return curated.join(latest, null_safe_keys(curated, latest, (*FILE_KEYS, "run_id")), "left_semi")
