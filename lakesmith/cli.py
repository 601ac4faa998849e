"""Command-line interface. Arguments are derived from each command's or job's function signature."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakesmith.commands import COMMANDS
from lakesmith.errors import LakeError
from lakesmith.jobs import JOBS
from lakesmith.plans.medallion.question import Question
from lakesmith.session import build_session
from lakesmith.tables.lake import DEFAULT_NAMESPACE, LAYERS, Lake
from lakesmith.tables.table import DEFAULT_CODEC, Table

# Help text for arguments whose names are not self-explanatory.
ARGUMENT_HELP = {
    "source_dir": "the folder of the input tables",
    "table": "as layer.table",
    "source": "the table to take values from, as layer.table",
    "segment": "the market segment to rank",
    "cutoff": "rank orders placed before this day by what ships after it",
    "top": "how many orders to rank",
    "label": "the source's name, kept in every Bronze row",
    "prefixed": "the source has TPC-H table and column names",
    "by_ship_month": "partition the Bronze lines by shipping month",
    "condition": "a SQL condition on the rows to delete",
    "mistake": "the SQL condition of the mistaken delete",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command or job and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakesmith").setLevel(logging.INFO)
    spark = build_session(master=args.master)
    try:
        result = args.function(**_resolve_arguments(spark, args))
    except LakeError as error:
        print(f"lakesmith: {error}", file=sys.stderr)
        if error.rows is not None:
            error.rows.show(args.show, truncate=False)
        return 1
    if result is not None:
        _output_result(result, args)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands, with jobs under the `run` subcommand."""
    parser = argparse.ArgumentParser(
        prog="lakesmith", description="Build and keep an order lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command.__name__.replace("_", "-"), command)
    job_subparsers = subparsers.add_parser(
        "run", help="Run a job on a source folder."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_command(job_subparsers, name, job)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    parameters = inspect.signature(function).parameters
    for parameter in parameters.values():
        if parameter.name == "question":
            for field in dataclasses.fields(Question):
                _add_argument(parser, field.name, field.type, field.default)
        elif parameter.name not in ("spark", "lake"):
            _add_argument(
                parser, parameter.name, parameter.annotation, parameter.default
            )

    if "lake" in parameters or "table" in parameters:
        storage_group = parser.add_argument_group("where the tables are")
        storage_group.add_argument(
            "--lake", help="a folder with a subfolder for each layer"
        )
        for layer in LAYERS:
            storage_group.add_argument(f"--{layer}", help="this layer's own location")
        storage_group.add_argument(
            "--namespace", default=DEFAULT_NAMESPACE, help="default: %(default)s"
        )
        storage_group.add_argument(
            "--codec", default=DEFAULT_CODEC, help="of new tables: %(default)s"
        )
    runtime_group = parser.add_argument_group("running")
    runtime_group.add_argument("--master", help="unless spark-submit sets it")
    runtime_group.add_argument(
        "--show", type=int, default=50, help="rows to print: %(default)s"
    )
    runtime_group.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = ARGUMENT_HELP.get(name, "")
    if default is inspect.Parameter.empty:
        parser.add_argument(name, type=_get_type_converter(arg_type), help=help_text)
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif typing.get_origin(arg_type) is Sequence:
        parser.add_argument(
            flag,
            type=_get_type_converter(*typing.get_args(arg_type)),
            nargs="+",
            default=default,
        )
    else:
        help_text += " (default: %(default)s)"
        parser.add_argument(
            flag, type=_get_type_converter(arg_type), default=default, help=help_text
        )


def _get_type_converter(arg_type: type) -> Callable[[str], object]:
    return {date: date.fromisoformat, datetime: _instant, Table: str}.get(
        arg_type, arg_type
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _resolve_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    kwargs = {}
    for name, parameter in inspect.signature(args.function).parameters.items():
        if name == "spark":
            kwargs[name] = spark
        elif name == "lake":
            kwargs[name] = _build_lake(spark, args, optional=parameter.default is None)
        elif name == "question":
            kwargs[name] = Question(args.segment, args.cutoff, args.top)
        elif parameter.annotation is Table:
            layer, _, table_name = getattr(args, name).partition(".")
            kwargs[name] = _build_lake(spark, args).table(layer, table_name)
        else:
            kwargs[name] = getattr(args, name)
    return kwargs


def _build_lake(
    spark: SparkSession, args: argparse.Namespace, optional: bool = False
) -> Lake:
    locations = dict(Lake.under(spark, args.lake).locations) if args.lake else {}
    locations |= {
        layer: getattr(args, layer) for layer in LAYERS if getattr(args, layer)
    }
    if not locations and not optional:
        raise LakeError(
            "Say where the tables are, with --lake or a location for each layer."
        )
    codecs = dict.fromkeys(LAYERS, args.codec)
    return Lake(
        spark, locations or Lake.scratch(spark).locations, args.namespace, codecs
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output, compression=DEFAULT_CODEC)
    else:
        result.show(args.show, truncate=False)
