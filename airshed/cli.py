"""Command-line interface. Each command's options are generated from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from airshed.commands import COMMANDS
from airshed.registry import Query, discover_queries
from airshed.session import build_session
from airshed.sources.delimited import write_csv
from airshed.sources.parquet import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query, and show or save the resulting DataFrame."""
    description = "Jobs and reports for air-quality sensor networks."
    run(build_parser("airshed", description, COMMANDS, discover_queries()), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv`` with a parser from ``build_parser`` and run the selected command."""
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    result_df = function(build_session(), **options)
    if not save_to:
        result_df.show(num_rows, truncate=False)
    elif save_to.rstrip("/").endswith(".csv"):
        write_csv(result_df, save_to)
    else:
        write_parquet(result_df, save_to)


def build_parser(
    program: str,
    description: str,
    commands: Mapping[str, Query],
    queries: Mapping[str, Query],
) -> argparse.ArgumentParser:
    """Build a parser with the given commands, plus a ``query`` subcommand for the built-in queries."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    command_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in commands.items():
        _add_command(command_subparsers, name, function)
    query_parser = command_subparsers.add_parser(
        "query", help="Run a ready-made query on the Parquet tables of a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in queries.items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    _session, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=parameter.annotation, required=True)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                flag,
                type=parameter.annotation,
                default=parameter.default,
                help=help_text,
            )
    parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="folder to replace by the result: Parquet, or CSV if *.csv",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=15,
        metavar="ROWS",
        help="rows to print if the result isn't saved",
    )
