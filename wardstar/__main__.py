"""Command line of the warehouse.

Keep a named warehouse up to date from a folder of extracts:

    python -m wardstar load EXTRACTS WAREHOUSE [--csv] [--as-of DATE]
    python -m wardstar refresh EXTRACTS WAREHOUSE --since DATE [--csv]

or run one job of ``wardstar.jobs`` (for example ``readmission_rate_star``) and
write its result to a folder that must not exist yet:

    python -m wardstar JOB EXTRACTS OUTPUT [--format parquet|csv]

Extracts are ``<table>.parquet`` or, with ``--csv``, one folder of headed CSV
files per table.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wardstar import jobs
from wardstar.plans.loads import load_from_extracts, warehouse_full_load
from wardstar.plans.refresh import warehouse_daily_refresh
from wardstar.plans.warehouse import AS_OF
from wardstar.schemas import SOURCE_SCHEMAS
from wardstar.session import build_session
from wardstar.sources.csv_ingest import stage_extracts
from wardstar.sources.tables import read_sources


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.csv:
        load_from_extracts(spark, args.extracts, args.target, args.as_of)
    else:
        warehouse_full_load(spark, read_sources(spark, args.extracts), args.target, args.as_of)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    malformed = None
    if args.csv:
        src, malformed = stage_extracts(spark, args.extracts, args.target, tuple(SOURCE_SCHEMAS))
    else:
        src = read_sources(spark, args.extracts)
    warehouse_daily_refresh(spark, src, args.target, args.since, malformed=malformed)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    writer = getattr(jobs, args.command)(spark, args.extracts).write  # fails if the folder exists
    if args.format == "csv":
        writer.option("header", True).csv(args.target)
    else:
        writer.parquet(args.target)


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="wardstar", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, action in [("load", load), ("refresh", refresh), *((job, run_job) for job in available_jobs())]:
        command = commands.add_parser(name)
        command.add_argument("extracts")
        command.add_argument("target")
        command.set_defaults(action=action)
        if action is run_job:
            command.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        else:
            command.add_argument("--csv", action="store_true")
        if action is load:
            command.add_argument("--as-of", default=AS_OF)
        if action is refresh:
            command.add_argument("--since", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = build_session()
    args.action(spark, args)


if __name__ == "__main__":
    main()
