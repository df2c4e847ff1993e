"""Command-line interface to list commands, run a report or job, or execute a SQL query."""

from __future__ import annotations

import argparse
import contextlib
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallymart import catalog
from tallymart.jobs.publishing import EXPORT_FORMAT, StatementError, adhoc_view_query
from tallymart.jobs.suite import report_suite_run
from tallymart.session import build_session
from tallymart.sources.warehouse import WarehouseError


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    if args.action == "list":
        sys.stdout.write(_format_command_list())
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if args.action == "sql":
            _output_result(
                adhoc_view_query(spark, args.source, args.statement, with_tables=True),
                args,
            )
            return 0
        command = catalog.commands()[args.name]
        result_df = command(spark, args.source, **dict(args.options))
        _output_result(result_df, args)
    except (WarehouseError, StatementError, PySparkException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return int(
        command is report_suite_run
        and not result_df.filter("status = 'failed'").isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--rows",
        type=int,
        default=25,
        help="how many rows to print (default: %(default)s)",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    common.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format for --save",
    )

    parser = argparse.ArgumentParser(
        prog="tallymart", description="Financial reporting on a retail star schema."
    )
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="list the reports and jobs")

    run = subparsers.add_parser("run", parents=[common], help="run one report or job")
    run.add_argument(
        "name",
        choices=catalog.commands(),
        metavar="name",
        help="a name that 'list' shows",
    )
    run.add_argument("source", help="the folder of tables to read")
    run.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="key=value",
        help="such as output=/dw or limit=10",
    )

    sql = subparsers.add_parser(
        "sql", parents=[common], help="answer a SQL query over the tables and views"
    )
    sql.add_argument("source", help="the folder of tables to read")
    sql.add_argument("statement", help="a query in Spark SQL")
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse `key=value`, trying the value as JSON, then as an ISO date, and falling back to a string."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form key=value")
    for parse in (json.loads, date.fromisoformat) if key != "output" else ():
        with contextlib.suppress(ValueError):
            return key, parse(value)
    return key, value


def _format_command_list() -> str:
    lines = []
    for topic, commands in catalog.commands_by_topic().items():
        lines.append(f"{topic}:\n")
        lines += [
            f"  {name:28}{inspect.getdoc(command).splitlines()[0]}\n"
            for name, command in commands.items()
        ]
    return "".join(lines)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        result_df.show(args.rows, truncate=40)
    elif args.format == "csv":
        result_df.write.options(**EXPORT_FORMAT).csv(args.save)
    else:
        result_df.write.parquet(args.save)
