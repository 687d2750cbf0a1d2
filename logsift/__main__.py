"""Command line: list the reports, run one over a folder of tables, or run a log job.

    python -m logsift list
    python -m logsift run requests_per_browser /data/logs
    python -m logsift run curate_parsed_logs /data/logs --out /data/curated --format parquet
    python -m logsift convert /logs/web_log/log_01 --out /data/csv --quarantine /data/malformed
    python -m logsift curate /data/csv --out /data/curated-csv
    python -m logsift load /data/curated-csv --url jdbc:postgresql://db/logs --user loader

``load`` takes the database password from the environment variable DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from logsift.plans.catalog import reports
from logsift.plans.jobs import convert_files_to_csv, curate_files, load_curated_files


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="logsift", description="Access-log reports and jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name")
    run.add_argument("tables_dir", help="folder holding the Parquet tables")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--rows", type=int, default=50, help="rows to print when --out is not given")
    convert = sub.add_parser("convert", help="write raw log files as headerless CSV per source, batch and date")
    convert.add_argument("paths", nargs="+", help="log files or folders")
    convert.add_argument("--out", required=True, help="folder for the CSV")
    convert.add_argument("--quarantine", required=True, help="folder for malformed lines")
    convert.add_argument("--replace", action="store_true", help="replace the days that are already there")
    curate = sub.add_parser("curate", help="curate converted logs into CSV per source, batch and date")
    curate.add_argument("csv", help="folder that convert wrote")
    curate.add_argument("--out", required=True, help="folder for the curated CSV")
    curate.add_argument("--strict", action="store_true", help="require both a time and a known protocol")
    curate.add_argument("--replace", action="store_true", help="replace the days that are already there")
    load = sub.add_parser("load", help="append curated logs to one database table per source and batch")
    load.add_argument("curated", help="folder that curate wrote")
    load.add_argument("--url", required=True, help="JDBC address of the database")
    load.add_argument("--user", required=True)
    load.add_argument("--driver", default="org.postgresql.Driver", help="JDBC driver class")
    args = parser.parse_args(argv)

    if args.command == "convert":
        spark = SparkSession.builder.appName("logsift convert").getOrCreate()
        mode = "overwrite" if args.replace else "errorifexists"
        malformed = convert_files_to_csv(spark, args.paths, args.out, args.quarantine, mode)
        for row in malformed.toLocalIterator():
            print(*row, sep="\t")
        return 0
    if args.command == "curate":
        spark = SparkSession.builder.appName("logsift curate").getOrCreate()
        curate_files(spark, args.csv, args.out, "overwrite" if args.replace else "errorifexists", strict=args.strict)
        return 0
    if args.command == "load":
        spark = SparkSession.builder.appName("logsift load").getOrCreate()
        access = {"user": args.user, "password": os.environ.get("DB_PASSWORD", ""), "driver": args.driver}
        print(*load_curated_files(spark, args.curated, args.url, access), sep="\n")
        return 0
    catalogue = reports()
    if args.command == "list":
        for name, fn in sorted(catalogue.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.name not in catalogue:
        print(f"unknown report {args.name!r}; try 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"logsift {args.name}").getOrCreate()
    result = catalogue[args.name](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
