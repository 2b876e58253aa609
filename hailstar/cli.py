"""Command-line interface. Run with ``python -m hailstar <command>`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hailstar.bronze.audit import coverage, get_monthly_pickup_ranges
from hailstar.bronze.backfill import backfill
from hailstar.bronze.file_batch import LOAD_LOG
from hailstar.bronze.repair import resume_files
from hailstar.bronze.store import BronzeStore, Run
from hailstar.catalog import named_queries
from hailstar.months import SOURCE_MONTH, Month
from hailstar.operators.combine import union_all
from hailstar.plans.audit import audit_models
from hailstar.plans.end_to_end import CHECK_RESULTS, run_all
from hailstar.plans.warehouse import Warehouse
from hailstar.quality.keys import check_relationships
from hailstar.quality.suite import check_silver, silver_failures
from hailstar.reports.standard import FACT_REPORTS, build_reports, export_reports
from hailstar.services import FIRST_MONTH, LAST_MONTH, SERVICES, Service
from hailstar.session import build_session
from hailstar.silver.zones import DuplicateZoneError
from hailstar.sources import scratch
from hailstar.sources.inputs import read_zone_lookup
from hailstar.sources.monthly_files import EmptyManifestError, get_available_month_range
from hailstar.streaming.ingest import ingest_files
from hailstar.streaming.job import StreamTarget

_OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder of <service>_tripdata_YYYY-MM.parquet files",
    },
    "--lake": {"required": True, "help": "folder that holds the stored tables"},
    "--zones": {"required": True, "help": "the zone lookup, as Parquet or CSV"},
    "--service": {
        "choices": [service.name for service in SERVICES],
        "help": "default: all",
    },
    "--first": {"type": Month.parse, "metavar": "YYYY-MM"},
    "--last": {"type": Month.parse, "metavar": "YYYY-MM"},
    "--months": {
        "type": Month.parse,
        "nargs": "+",
        "required": True,
        "metavar": "YYYY-MM",
    },
    "--append": {
        "action": "store_true",
        "help": "add to a month's rows instead of replacing them",
    },
    "--afresh": {
        "action": "store_true",
        "help": "also redo what a stopped build had finished",
    },
    "--interval": {
        "help": "keep running, looking for files this often, such as '1 minute'"
    },
    "--reports": {"required": True, "help": "folder for the CSV files"},
    "--input": {"required": True, "help": "folder of input tables"},
    "--target": {"help": "folder for the tables that the query stores"},
    "--rules": {"required": True, "help": "Parquet table of declared checks"},
    "--keep-failures": {
        "action": "store_true",
        "help": "also store the offending trips",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing CSV"
    },
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "report": {
        "choices": list(FACT_REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a SELECT over the models"},
}


def _get_selected_services(options: Namespace) -> list[Service]:
    return [service for service in SERVICES if options.service in (None, service.name)]


def _read_bronze_tables(
    spark: SparkSession, options: Namespace
) -> dict[Service, DataFrame]:
    return {
        service: BronzeStore(spark, options.lake).read(service)
        for service in _get_selected_services(options)
    }


def _months_to_load(spark: SparkSession, options: Namespace) -> tuple[Month, Month]:
    if options.first and options.last:
        return options.first, options.last
    first, last = get_available_month_range(
        spark, _get_selected_services(options), options.source
    )
    return options.first or first, options.last or last


def _write_result(df: DataFrame, options: Namespace) -> None:
    """Write the full result to Parquet, or stream it to stdout as CSV one partition at a time."""
    if options.output:
        df.write.parquet(options.output)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _run(spark: SparkSession, options: Namespace) -> int:
    """Load, build, check and export end to end; exit with 1 if a corrupt file was skipped."""
    run = Run()
    run_all(spark, options.source, options.lake, run=run)
    load_log_df = (
        BronzeStore(spark, options.lake)
        .log(LOAD_LOG)
        .read()
        .filter(col("run_id") == run.run_id)
    )
    _write_result(load_log_df.orderBy("file_name"), options)
    return 0 if load_log_df.filter("status = 'unreadable'").isEmpty() else 1


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load a range of monthly files into bronze (default: all available months)."""
    months = _months_to_load(spark, options)
    folders = (options.source, options.lake)
    _write_result(
        backfill(
            spark,
            _get_selected_services(options),
            *months,
            *folders,
            append=options.append,
        ),
        options,
    )


def _resume(spark: SparkSession, options: Namespace) -> None:
    """Load only the months that are missing from bronze or differ from their source files."""
    bronze = BronzeStore(spark, options.lake)
    months = _months_to_load(spark, options)
    report_df = union_all(
        resume_files(bronze, service, *months, options.source).select(
            lit(service.name).alias("service_type"), "*"
        )
        for service in _get_selected_services(options)
    )
    _write_result(report_df.orderBy("service_type", *SOURCE_MONTH), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load each newly arriving monthly file into bronze exactly once."""
    target = StreamTarget(spark, options.lake, options.interval)
    streams = [
        ingest_files(service, options.source, target)
        for service in _get_selected_services(options)
    ]
    # Poll each stream with a short timeout so that a failure in any of them is raised promptly.
    while not all([stream.awaitTermination(1) for stream in streams]):
        pass
    _write_result(
        get_monthly_pickup_ranges(_read_bronze_tables(spark, options)).orderBy(
            "service_type", *SOURCE_MONTH
        ),
        options,
    )


def _coverage(spark: SparkSession, options: Namespace) -> None:
    """Show loaded and missing months in bronze (default range: the study period)."""
    months = options.first or FIRST_MONTH, options.last or LAST_MONTH
    _write_result(coverage(_read_bronze_tables(spark, options), *months), options)


def _build(spark: SparkSession, options: Namespace) -> None:
    """Build the silver and gold models from bronze."""
    bronze = BronzeStore(spark, options.lake)
    feeds = {service: bronze.read(service) for service in SERVICES}
    zones_df = read_zone_lookup(spark, options.zones)
    input_paths = [options.zones, *(bronze.table(service).path for service in SERVICES)]
    counts_df = Warehouse(spark, options.lake).build(
        feeds, zones_df, [] if options.afresh else input_paths
    )
    _write_result(counts_df, options)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the models after bronze months have been reloaded."""
    bronze = BronzeStore(spark, options.lake)
    warehouse = Warehouse(spark, options.lake)
    for service in _get_selected_services(options):
        warehouse.refresh(service, bronze.read(service), options.months)


def _check(spark: SparkSession, options: Namespace) -> int:
    """Run the built-in checks on the stored models; exit with 1 if an error-level check fails."""
    warehouse = Warehouse(spark, options.lake)
    results_df = (
        warehouse.table(CHECK_RESULTS)
        .overwrite(check_silver(warehouse.silver()))
        .read()
    )
    key_checks_df = (
        warehouse.table("key_checks")
        .overwrite(check_relationships(warehouse.star()))
        .read()
    )
    if options.keep_failures:
        warehouse.table("check_failures").overwrite(silver_failures(warehouse.silver()))
    key_results_df = key_checks_df.selectExpr(
        "'fact_trips' AS model",
        "fact_column AS column_name",
        "'relationship' AS check_name",
        "'error' AS severity",
        "orphan_rows + repeated_keys AS failures",
        "IF(orphan_rows + repeated_keys = 0, 'pass', 'error') AS status",
    )
    results_df = results_df.unionByName(key_results_df)
    _write_result(results_df, options)
    return 0 if results_df.filter("status = 'error'").isEmpty() else 1


def _audit(spark: SparkSession, options: Namespace) -> int:
    """Run custom rules on the stored models and save failing rows; same exit codes as check."""
    results_df = audit_models(
        Warehouse(spark, options.lake), spark.read.parquet(options.rules)
    )
    _write_result(results_df.orderBy("rule_id"), options)
    return 0 if results_df.filter("status = 'error'").isEmpty() else 1


def _report(spark: SparkSession, options: Namespace) -> None:
    """Build a report using only the stored fact table and zone dimension."""
    star_tables = map(Warehouse(spark, options.lake).read, ("fact_trips", "dim_zones"))
    _write_result(
        build_reports(*star_tables, [options.report])[options.report], options
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the standard reports from the stored models as CSV."""
    warehouse = Warehouse(spark, options.lake)
    export_reports(
        warehouse.read("fact_trips"), warehouse.read("dim_zones"), options.reports
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the stored models by name."""
    Warehouse(spark, options.lake).register_views()
    _write_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = named_queries()[options.name]
    accepts_target = "target" in inspect.signature(query).parameters
    _write_result(
        query(
            spark,
            options.input,
            **({"target": options.target} if accepts_target else {}),
        ),
        options,
    )


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], int | None], str]] = {
    "run": (_run, "--source --lake --output"),
    "backfill": (
        _backfill,
        "--source --lake --service --first --last --append --output",
    ),
    "resume": (_resume, "--source --lake --service --first --last --output"),
    "watch": (_watch, "--source --lake --service --interval --output"),
    "coverage": (_coverage, "--lake --service --first --last --output"),
    "build": (_build, "--lake --zones --afresh --output"),
    "refresh": (_refresh, "--lake --service --months"),
    "check": (_check, "--lake --keep-failures --output"),
    "audit": (_audit, "--lake --rules --output"),
    "report": (_report, "report --lake --output"),
    "export": (_export, "--lake --reports"),
    "sql": (_sql, "--lake statement --output"),
    "query": (_query, "name --input --target --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hailstar", description="A taxi trip lakehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Describe the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hailstar").setLevel(logging.INFO)
    handler, _ = _COMMANDS[options.command]
    spark = build_session(options.master)
    try:
        with scratch.workspace(spark):
            return handler(spark, options) or 0
    except (FileNotFoundError, EmptyManifestError, DuplicateZoneError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
