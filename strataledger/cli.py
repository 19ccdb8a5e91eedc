"""Command-line interface: ``python -m strataledger {job,stream,query} NAME ...``.

Each command's arguments and help text come from its function's signature and docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from strataledger.jobs import (
    billing,
    close,
    costs,
    folders,
    imports,
    month_end,
    protection,
    publishing,
    upkeep,
)
from strataledger.plans.catalog import QUERIES, collect_public_functions
from strataledger.session import get_session
from strataledger.sources.ledger import Ledger, LedgerError
from strataledger.streaming import commands as stream_commands

JOBS = collect_public_functions(
    imports, folders, costs, billing, protection, close, month_end, publishing, upkeep
)
STREAMS = collect_public_functions(stream_commands)

_ARGUMENT_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strataledger").setLevel(logging.INFO)

    spark = get_session()
    try:
        context = Ledger(spark, options.pop("ledger")) if "ledger" in options else spark
        result = function(context, **options)
    except (ValueError, FileNotFoundError, LedgerError, AnalysisException) as error:
        parser.exit(1, f"error: {error}\n")
    if save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for every job, stream and query."""
    parser = argparse.ArgumentParser(
        "strataledger", description="Billing for shared buildings."
    )
    subparsers = parser.add_subparsers(required=True)
    for group_name, summary, functions in (
        ("job", "change a stored ledger", JOBS),
        ("stream", "keep a stored ledger current", STREAMS),
        ("query", "report on raw feeds or a stored ledger", QUERIES),
    ):
        group = subparsers.add_parser(group_name, help=summary)
        commands = group.add_subparsers(required=True, metavar="NAME")
        for name, function in functions.items():
            doc = inspect.getdoc(function)
            command = commands.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            _add_arguments(command, function)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add required parameters as positional arguments and the rest as options.

    Passphrases are read from files, which keeps them out of process lists and shell histories.
    """
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "spark":
            continue
        is_required = parameter.default is parameter.empty
        option = f"--{name.replace('_', '-')}"
        converter = _ARGUMENT_PARSERS.get(
            (typing.get_args(hints[name]) or [hints[name]])[0], str
        )
        if name.endswith("passphrase"):
            parser.add_argument(
                f"{option}-file",
                dest=name,
                metavar="FILE",
                type=_read_secret,
                required=is_required,
            )
        elif is_required:
            parser.add_argument(name, type=converter)
        else:
            parser.add_argument(option, type=converter, default=parameter.default)
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--save-to", metavar="FOLDER", help="write the result as Parquet"
        )
    parser.set_defaults(function=function)


def _read_secret(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").rstrip("\r\n")
    except OSError as error:
        raise argparse.ArgumentTypeError(
            f"cannot read the file: {error.strerror}"
        ) from error
