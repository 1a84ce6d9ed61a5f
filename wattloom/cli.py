"""Command-line interface. Exposes each command and plan as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from wattloom import commands
from wattloom.plans import (
    drones,
    flows,
    grid,
    ingest,
    layers,
    members,
    sensors,
    storage,
)
from wattloom.session import build_session

# Help text for options that are shared across subcommands or are not self-explanatory.
OPTION_HELP = {
    "data_dir": "the folder of the input tables",
    "store": "the folder in which the job keeps its tables",
    "landing": "the folder of the raw files",
    "by_minute": "whether that folder is one that the ingest command writes",
    "every_seconds": "how often the stream looks for new input",
    "refresh_seconds": "the pause between two cycles",
    "buffer_minutes": "how long a file must be unchanged before it is loaded",
    "late": "whether a late reading is ignored or updates its published minute",
    "on_error": "whether a bad line costs its whole file or only itself",
    "keep_minutes": "how old a reading may be and still stay in silver",
    "zone": "the time zone of calendar days",
    "start": "an ISO time, included; UTC unless it has an offset",
    "end": "an ISO time, excluded; UTC unless it has an offset",
}


def subcommands() -> dict[str, Callable]:
    """Return the public functions of the command and plan modules, keyed by kebab-case name."""
    return {
        name.replace("_", "-"): function
        for module in (
            commands,
            ingest,
            layers,
            sensors,
            flows,
            grid,
            members,
            drones,
            storage,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, *other_types = get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(parameter.annotation) is Literal:
        kwargs = {"choices": get_args(parameter.annotation)}
    elif get_origin(parameter.annotation) is Sequence:
        kwargs = {"type": value_type, "nargs": "+"}
    elif NoneType in other_types:
        kwargs = {"type": lambda text: value_type(text) if text else None}
    else:
        kwargs = {"type": value_type}
    help_text = OPTION_HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        kwargs |= {"required": True, "help": help_text}
    else:
        kwargs |= {
            "default": parameter.default,
            "help": f"{help_text} (default: %(default)s)",
        }
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(
    functions: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with options derived from the subcommands' signatures."""
    parser = argparse.ArgumentParser(prog="wattloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in (functions or subcommands()).items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected subcommand from ``functions``, which defaults to the built-in subcommands."""
    parser = build_parser(functions)
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    try:
        result_df = function(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except ValueError as exc:
        parser.error(str(exc))
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
