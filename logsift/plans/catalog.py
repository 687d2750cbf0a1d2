"""Every report and job query of the library by name.

A query is a public function ``name(spark, tables_dir) -> DataFrame`` of one
of the plan modules; the catalogue finds them, so a new report is available
by name as soon as it is written.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logsift.plans import (
    capacity,
    causes,
    curated_reports,
    graphs,
    job_queries,
    line_reports,
    models,
    navigation,
    parsed_reports,
    repairs,
    route_reports,
    savings,
    sharing,
    site,
    star,
    user_reports,
)

MODULES = (curated_reports, route_reports, user_reports, parsed_reports, line_reports, job_queries, graphs, models, repairs, capacity, navigation, causes, savings, sharing, site, star)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and not extra_required:
                found[name] = fn
    return found
