"""Run any report, job, stream or model from the command line."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tracktally import jobs, models, reports, streaming
from tracktally.session import build_session, size_shuffles
from tracktally.sources.folder import Folder
from tracktally.sources.store import SchemaError, Source, Store
from tracktally.sources.stored_table import StoredTable
from tracktally.streaming.runner import Pace

Command = Callable[..., DataFrame | None]

_PREVIEW_ROWS = 40


def discover_commands() -> dict[str, Command]:
    """Return all public functions that take ``(spark, source, ...)``, keyed by name."""
    commands = {}
    for package in (reports, jobs, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "source"] and not name.startswith("_"):
                    commands.setdefault(name, function)
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function found by `discover_commands`."""
    parser = argparse.ArgumentParser(prog="tracktally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in discover_commands().items():
        doc = inspect.getdoc(command).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    """Add a CLI option for each of the command's keyword parameters."""
    parameters = dict(inspect.signature(command).parameters)
    output_param = parameters.pop("output_dir", None)
    parser.add_argument("source", help="folder with the store's tables")
    parser.add_argument(
        "--output-dir",
        required=output_param is not None
        and output_param.default is output_param.empty,
        help="folder in which to store the resulting tables",
    )
    if parameters.pop("pace", None):
        parser.add_argument(
            "--batch-bytes", type=int, default=Pace.batch_bytes, help="per batch"
        )
        parser.add_argument(
            "--poll-interval", help='keep running, for example every "5 minutes"'
        )
        parser.add_argument(
            "--paused", action="store_true", help="only show the result so far"
        )
    for name, parameter in list(parameters.items())[2:]:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(parameter.default),
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracktally").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    size_shuffles(spark, Folder(spark, options["source"]).size())

    parameters = inspect.signature(command).parameters
    if parameters["source"].annotation == Source:
        options["source"] = Store(spark, options["source"], strict=True)
    if "pace" in parameters:
        options["pace"] = Pace(
            *(options.pop(field.name) for field in dataclasses.fields(Pace))
        )
    # Jobs and streams write their own tables; results of other commands are written here.
    result_dir = None if "output_dir" in parameters else options.pop("output_dir")
    try:
        result = command(spark, **options)
    except SchemaError as error:
        parser.exit(1, f"tracktally: {error}\n")
    if result_dir is not None:
        table = StoredTable(spark, Folder(spark, result_dir) / command.__name__)
        table.replace(result)
        result = table.read()
    if result is not None:
        result.show(_PREVIEW_ROWS, truncate=40)
