"""Command line: run the daily load or write one report.

    python -m contactlake daily --tables DIR --lake ROOT --table-path PATH
    python -m contactlake daily --landing DIR --lake ROOT --jdbc-url URL --jdbc-table T
    python -m contactlake report kpi_daily_rates --tables DIR --out PATH

``--tables`` is a folder of Parquet tables describing the landing folder
(``deliveries``, ``call_records``, ...); ``--landing`` a folder of delivered
CSV exports. JDBC user and password come from the environment variables
``CONTACTLAKE_JDBC_USER`` and ``CONTACTLAKE_JDBC_PASSWORD``. The Spark
session is taken from ``spark-submit`` (or created with its defaults) and
must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from contactlake.plans import checks, lake, load_jobs, reports, serving
from contactlake.plans.tables import CallTables
from contactlake.sources.exports import landing_from_folder


def report_jobs() -> dict:
    """Every report job of the library by name: functions of (spark, tables_dir)."""
    jobs = {}
    for module in (reports, checks, load_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m contactlake")
    sub = p.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="landing -> Bronze -> Silver -> Gold -> reporting table")
    src = daily.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder of Parquet tables describing the landing folder")
    src.add_argument("--landing", help="folder of delivered CSV exports")
    daily.add_argument("--lake", required=True, help="lake root for the Bronze, Silver and Gold zones")
    dst = daily.add_mutually_exclusive_group(required=True)
    dst.add_argument("--table-path", help="reporting table kept as Parquet at this path")
    dst.add_argument("--jdbc-url", help="JDBC URL of the reporting database")
    daily.add_argument("--jdbc-table", default="llamadas", help="reporting table name (JDBC)")
    daily.add_argument("--jdbc-driver", help="JDBC driver class, passed unchanged")
    daily.add_argument("--full", action="store_true", help="rebuild every month instead of the touched ones")
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", help="report name, e.g. kpi_daily_rates")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True, help="output folder (replaced)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("contactlake").getOrCreate()
    if args.command == "report":
        jobs = report_jobs()
        if args.name not in jobs:
            print(f"unknown report {args.name}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
            return 2
        jobs[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    if args.tables:
        t = CallTables(spark, args.tables)
        deliveries, call_records = t.deliveries, t.call_records
    else:
        deliveries, call_records = landing_from_folder(spark, args.landing)
    if args.table_path:
        target = serving.ParquetTable(args.table_path)
    else:
        options = {
            k: v
            for k, v in {
                "user": os.environ.get("CONTACTLAKE_JDBC_USER"),
                "password": os.environ.get("CONTACTLAKE_JDBC_PASSWORD"),
                "driver": args.jdbc_driver,
            }.items()
            if v is not None
        }
        target = serving.JdbcTable(args.jdbc_url, args.jdbc_table, options)
    result = lake.run_daily_load(spark, deliveries, call_records, args.lake, target, incremental=not args.full)
    result.inventory.orderBy("zone", "period").show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
