"""Command-line interface, run with ``python -m lakeworks <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeworks import plans
from lakeworks.plans import api, facility_jobs, maintenance, orders
from lakeworks.session import build_session
from lakeworks.sinks.tables import write_table
from lakeworks.sources.api_client import ApiSettings, HttpClient
from lakeworks.sources.paths import exists
from lakeworks.sources.tables import SCHEMAS, query_tables, read_table, table_path
from lakeworks.workspace import new_temp_path

TOKEN_VARIABLE = "LAKEWORKS_API_TOKEN"

_VALUE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in :mod:`lakeworks.plans` that require only ``(spark, data_dir)``."""
    reports = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and required == ["spark", "data_dir"]:
                reports[name] = function
    return dict(sorted(reports.items()))


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        write_table(result, path)
    else:
        result.show(truncate=60)


def _parse_report_options(
    report: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs into report arguments, inferring types from their defaults."""
    parsers = {
        name: _VALUE_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(report).parameters.items()
        if type(parameter.default) in _VALUE_PARSERS
    }
    options = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(
                f"{report.__name__} has no setting {name}; it has {list(parsers)}"
            )
        options[name] = parsers[name](value)
    return options


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = discover_reports()[args.name]
    options = _parse_report_options(report, args.set)
    if "output" in inspect.signature(report).parameters:
        options["output"] = args.output or new_temp_path(spark, args.name)
        print(f"storing tables in {options['output']}")
    elif args.output:
        raise ValueError(f"{args.name} stores no tables of its own; use --result")
    _write_or_show(report(spark, args.data_dir, **options), args.result)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    existing_tables = [
        name for name in SCHEMAS if exists(spark, table_path(args.data_dir, name))
    ]
    if not existing_tables:
        raise ValueError(f"{args.data_dir} holds none of the raw tables")
    tables = {name: read_table(spark, args.data_dir, name) for name in existing_tables}
    _write_or_show(query_tables(args.text, tables), args.result)


def _clean_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    multi_line = not args.single_line
    logs = maintenance.clean_export(
        spark, args.csv_path, args.strict, args.staging, multi_line
    )
    write_table(logs, args.output)


def _facility_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    executed_jobs = facility_jobs.run_jobs(spark, args.data_dir, args.output)
    print(
        f"ran: {', '.join(executed_jobs)}"
        if executed_jobs
        else "all jobs had already finished"
    )


def _curate_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    orders.publish_latest_orders(
        spark, args.job_name, args.source_table, args.destination
    )


def _upsert_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    orders.upsert_new_loads(spark, args.landing, args.output)


def _ingest_api(spark: SparkSession, args: argparse.Namespace) -> None:
    if TOKEN_VARIABLE not in os.environ:
        raise ValueError(f"set {TOKEN_VARIABLE} to the API's bearer token")
    feeds = spark.createDataFrame(pa.table({"feed": args.feed}))
    client = HttpClient(args.base_url, args.style)
    settings = ApiSettings(
        os.environ[TOKEN_VARIABLE], requests_per_s=args.requests_per_second
    )
    ingest = api.ingest_feeds_by_cursor if args.style == "cursor" else api.ingest_feeds
    ingest(feeds, client, settings, args.output, args.run_time, args.connections)
    # Safe to collect: there is at most one error per feed given on the command line.
    errors = api.read_errors(spark, args.output, args.run_time).collect()
    if errors:
        raise SystemExit("\n".join(error.message for error in errors))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeworks")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, help_text: str, *arguments: str
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command("list", None, "list the reports")
    report = add_command(
        "report", _report, "run one report over a folder of raw tables"
    )
    report.add_argument("name", choices=discover_reports(), metavar="name")
    report.add_argument("data_dir")
    report.add_argument("--output", help="folder for the tables that the report stores")
    report.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    sql = add_command(
        "sql", _sql, "answer SQL over a folder of raw tables", "data_dir", "text"
    )
    for subparser in (report, sql):
        subparser.add_argument(
            "--result", help="write the result here instead of showing its first rows"
        )

    clean = add_command(
        "clean-logs", _clean_logs, "clean a maintenance export", "csv_path", "output"
    )
    clean.add_argument(
        "--strict", action="store_true", help="fail on what cannot be read"
    )
    clean.add_argument(
        "--staging", help="folder for the parsed and the quarantined records"
    )
    clean.add_argument(
        "--single-line", action="store_true", help="no value has a line break"
    )
    add_command(
        "facility-jobs",
        _facility_jobs,
        "run or resume the six jobs",
        "data_dir",
        "output",
    )
    arguments = ("job_name", "source_table", "destination")
    add_command(
        "curate-orders",
        _curate_orders,
        "publish each customer's latest order",
        *arguments,
    )
    add_command(
        "upsert-orders",
        _upsert_orders,
        "upsert newly landed order files",
        "landing",
        "output",
    )

    ingest = add_command(
        "ingest-api", _ingest_api, "land the records of feeds", "base_url", "output"
    )
    ingest.add_argument("--feed", action="append", required=True)
    ingest.add_argument("--run-time", type=datetime.fromisoformat, required=True)
    ingest.add_argument("--style", choices=("page", "offset", "cursor"), default="page")
    ingest.add_argument("--connections", type=int)
    ingest.add_argument(
        "--requests-per-second", type=float, default=ApiSettings.requests_per_s
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in discover_reports().items():
            print(f"{name:26} {report.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(build_session(f"lakeworks {args.command}"), args)
    except (AnalysisException, ValueError, facility_jobs.JobsFailed) as error:
        raise SystemExit(f"lakeworks: {error}") from error
