"""Command-line interface for running jobs, queries and streams, and reading published tables.

Commands and options are discovered from the library's function signatures, so new jobs need no
registration here. The exit code is 0 on success, 2 for invalid arguments and 3 if a job or a single
request is rejected. Jobs and streams default to the current date.
"""

import inspect
import json
import logging
import pkgutil
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

import cuadre
from cuadre.options import parse_option
from cuadre.plans.runs import RunResult
from cuadre.session import build_session
from cuadre.sources.delimited import write_delimited
from cuadre.sources.scratch import scratch_scope
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming.feeds import Feed

EXIT_NOT_PUBLISHED = 3

_PACKAGES = ("cuadre.plans", "cuadre.models", "cuadre.streaming")
_COMMAND_HELP = {
    "run": "run a job that publishes tables",
    "query": "compute a report from the source tables",
    "report": "list published rows in order",
    "stream": "keep tables current from a feed of files",
}


def find_commands() -> dict[str, dict[str, Callable]]:
    """Discover the library's jobs, queries, reports and streams, keyed by kind and name."""
    commands = {kind: {} for kind in _COMMAND_HELP}
    packages = map(import_module, _PACKAGES)
    module_iters = (
        pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.") for pkg in packages
    )
    for module in chain.from_iterable(module_iters):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            leading_params = list(signature.parameters)[:2]
            if name.startswith("run_") and signature.return_annotation is RunResult:
                commands["run"][name.removeprefix("run_")] = function
            elif name.startswith("start_") and leading_params == ["tables", "feed"]:
                commands["stream"][name.removeprefix("start_")] = function
            elif leading_params == ["spark", "source"]:
                commands["query"][name] = function
            elif name.endswith("_report") and leading_params[:1] == ["warehouse"]:
                commands["report"][name.removesuffix("_report")] = function
    return commands


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="cuadre", description=cuadre.__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)
    for kind, functions in find_commands().items():
        subcommands = subparsers.add_parser(
            kind, help=_COMMAND_HELP[kind]
        ).add_subparsers(required=True, metavar="NAME")
        for name, function in sorted(functions.items()):
            doc = inspect.getdoc(function)
            command = subcommands.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            _add_arguments(
                command,
                function,
                _current_date_defaults() if kind in ("run", "stream") else {},
            )
            if kind in ("query", "report"):
                _add_output_arguments(command)
            if kind == "run":
                command.add_argument(
                    "--show", action="store_true", help="print the first new rows"
                )
    table_parser = subparsers.add_parser("table", help="read a published table")
    table_parser.add_argument("name")
    sql_parser = subparsers.add_parser("sql", help="query the published tables by name")
    sql_parser.add_argument("statement")
    views_parser = subparsers.add_parser(
        "views", help="print SQL that declares the tables' views"
    )
    views_parser.add_argument("database")
    unused_parser = subparsers.add_parser(
        "unused", help="list the folders that no published table needs"
    )
    for subparser in (table_parser, sql_parser, views_parser, unused_parser):
        subparser.add_argument(
            "--output", required=True, help="folder of the published tables"
        )
    for subparser in (table_parser, sql_parser):
        _add_output_arguments(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parsed = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cuadre").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        if parsed.kind == "run":
            return _report_job_result(_run_command(spark, parsed), parsed.show)
        if parsed.kind == "stream":
            _run_command(spark, parsed).awaitTermination()
        elif parsed.kind == "table":
            _write_output(Warehouse(spark, parsed.output).read(parsed.name), parsed)
        elif parsed.kind == "sql":
            Warehouse(spark, parsed.output).register_views()
            _write_output(spark.sql(parsed.statement), parsed)
        elif parsed.kind == "views":
            for statement in Warehouse(spark, parsed.output).view_statements(
                parsed.database
            ):
                print(f"{statement};")
        elif parsed.kind == "unused":
            warehouse = Warehouse(spark, parsed.output)
            for folder in chain.from_iterable(
                map(warehouse.unused_folders, warehouse.tables())
            ):
                print(folder)
        else:
            _write_output(_run_command(spark, parsed), parsed)
    return 0


def _current_date_defaults() -> dict[str, Any]:
    """Return current-date overrides for the library's defaults, and make ``period`` required."""
    today = date.today()
    date_defaults = dict.fromkeys(("run_date", "points_date", "levy_date"), today)
    return date_defaults | {
        "accreditation_year": today.year,
        "period": inspect.Parameter.empty,
    }


def _add_arguments(
    parser: ArgumentParser, function: Callable, defaults: dict[str, Any]
) -> None:
    parser.set_defaults(function=function)
    parameters = inspect.signature(function).parameters
    if parameters.keys() & {"source", "tables"}:
        parser.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
    if parameters.keys() & {"output", "warehouse"}:
        required = "warehouse" in parameters
        parser.add_argument(
            "--output", required=required, help="folder of the published tables"
        )
    if "feed" in parameters:
        parser.add_argument(
            "--feed", required=True, help="folder with one subfolder per table"
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help='keep running, and look this often: "5 minutes"'
        )
        parser.add_argument(
            "--keep-releases",
            type=int,
            help="remove what this run replaced so many batches ago",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default = defaults.get(name, parameter.default)
            required = default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=partial(_option, parameter.annotation),
                required=required,
                default=defaults.get(name, SUPPRESS),
                help=None if required else f"default: {default}",
            )


def _option(kind: Any, text: str) -> Any:
    try:
        return parse_option(text, kind)
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--to", help="new folder for all rows; without it the first are printed"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json", "orc"], default="parquet"
    )


def _run_command(spark: SparkSession, parsed: Namespace) -> Any:
    factories = {
        "spark": lambda: spark,
        "tables": lambda: Tables(spark, parsed.source),
        "warehouse": lambda: Warehouse(
            spark, parsed.output, vars(parsed).get("keep_releases")
        ),
        "feed": lambda: Feed(parsed.feed, parsed.files_per_batch, parsed.interval),
    }
    parameters = inspect.signature(parsed.function).parameters
    kwargs = {name: value for name, value in vars(parsed).items() if name in parameters}
    kwargs |= {
        name: factory() for name, factory in factories.items() if name in parameters
    }
    return parsed.function(**kwargs)


def _write_output(rows: DataFrame, parsed: Namespace) -> None:
    if parsed.to is None:
        rows.show(truncate=False)
    elif parsed.format == "csv":
        write_delimited(rows, parsed.to)
    else:
        rows.write.format(parsed.format).save(parsed.to)


def _report_job_result(result: RunResult, show: bool) -> int:
    if show:
        for name, df in result.tables.items():
            print(name)
            df.show(truncate=False)
    summary = {
        "job": result.job,
        "published": result.published,
        "refusals": result.refusals,
    }
    print(json.dumps(summary | dict(result.figures)))
    return 0 if result.published else EXIT_NOT_PUBLISHED
