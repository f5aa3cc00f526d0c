"""Command-line interface. Each function in ``commands.COMMANDS`` is a subcommand whose signature defines its arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from logweir.commands import COMMANDS
from logweir.session import build_session

_CONVERTERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _argument_options(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argument_options(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Iterable:
        return {"nargs": "+"}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": _CONVERTERS.get(annotation, annotation)}
    )


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an argument for each parameter after the Spark session. Parameters without a default are positional."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        options = _argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="logweir",
        description="PySpark jobs for event snapshots, web access logs and API documents.",
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview the DataFrame it returns, if any."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    spark = build_session(args.pop("master"), dict(args.pop("conf")))
    result_df = args.pop("command")(spark, **args)
    if result_df is not None:
        result_df.show(truncate=60)
