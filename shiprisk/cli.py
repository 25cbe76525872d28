"""Run a shipment delay report, model or streaming job on Spark."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiprisk import plans, streaming
from shiprisk.ml.settings import ModelSettings
from shiprisk.rules import BusinessRules
from shiprisk.session import build_session
from shiprisk.sources.filesystem import glob
from shiprisk.sources.scratch import scratch_scope
from shiprisk.sources.tables import create_local_df
from shiprisk.stores.versioned import SEGMENT_ROWS
from shiprisk.streaming.runner import Pacing

Command = Callable[..., DataFrame]


def discover_commands() -> dict[str, Command]:
    """Return all queries and jobs by name: public functions that require only ``spark`` and ``data_dir``."""
    commands = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(func).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and required == ["spark", "data_dir"]
                ):
                    commands[name] = func
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query or job, each exposing only the options it supports."""
    parser = argparse.ArgumentParser(prog="shiprisk", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in discover_commands().items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, set(inspect.signature(command).parameters))
    return parser


def _add_options(parser: argparse.ArgumentParser, command_params: set[str]) -> None:
    parser.add_argument("data_dir", help="folder with the input tables or CSV files")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_setting,
        action="append",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to this new folder",
    )
    parser.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows of the result to print (default 20)",
    )
    if "output_dir" in command_params:
        parser.add_argument(
            "--output-dir",
            required=True,
            help="folder for the job's tables, exports and state",
        )
    if "model_dir" in command_params:
        parser.add_argument(
            "--model-dir", help="folder of the stored model, which is fitted if absent"
        )
    if "database" in command_params:
        parser.add_argument(
            "--database",
            help="catalog database for the tables (default: named after their folder)",
        )
    if "single_file" in command_params:
        in_parts_help = "write the supplier export as ordered parts, in parallel, instead of as one file"
        parser.add_argument(
            "--in-parts", dest="single_file", action="store_false", help=in_parts_help
        )
    if "segment_rows" in command_params:
        segment_rows_help = (
            "the most stored rows that one change rewrites (default %(default)s)"
        )
        parser.add_argument(
            "--segment-rows",
            metavar="N",
            type=int,
            default=SEGMENT_ROWS,
            help=segment_rows_help,
        )
    if "scenarios" in command_params:
        scenario_help = "a scenario in place of the two standard ones, such as strict=80,0.2,0.5,20,35; may be repeated"
        scenario_kwargs = {
            "metavar": "NAME=COST,EDGE,EDGE,LIMIT,LIMIT",
            "default": argparse.SUPPRESS,
            "action": "append",
        }
        parser.add_argument(
            "--scenario",
            dest="scenarios",
            type=_scenario,
            help=scenario_help,
            **scenario_kwargs,
        )
    if "report_date" in command_params:
        parser.add_argument(
            "--report-date",
            required=True,
            type=date.fromisoformat,
            help="the day of the export",
        )
    if "pacing" in command_params:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pacing.files_per_batch,
            help="micro-batch size",
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for new files this often, such as '5 minutes'",
        )
    if "settings" in command_params:
        _add_dataclass_options(parser, "model settings", ModelSettings)
    if "rules" in command_params:
        _add_dataclass_options(parser, "business rules", BusinessRules)


def _add_dataclass_options(
    parser: argparse.ArgumentParser, title: str, settings_cls: type
) -> None:
    group = parser.add_argument_group(title)
    for field in dataclasses.fields(settings_cls):
        option = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            option,
            metavar="N",
            type=field.type,
            default=field.default,
            help="default %(default)s",
        )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _scenario(text: str) -> tuple[str, BusinessRules]:
    name, values = _setting(text)
    cost, *thresholds = values.split(",")
    return name, BusinessRules(int(cost), *map(float, thresholds))


def _build_command_kwargs(args: argparse.Namespace) -> dict:
    command_params = inspect.signature(args.command).parameters
    kwargs = {
        name: value for name, value in vars(args).items() if name in command_params
    }
    for name, cls in {
        "settings": ModelSettings,
        "pacing": Pacing,
        "rules": BusinessRules,
    }.items():
        if name in command_params:
            kwargs[name] = cls(
                **{
                    field.name: getattr(args, field.name)
                    for field in dataclasses.fields(cls)
                }
            )
    if "scenarios" in kwargs:
        kwargs["scenarios"] = dict(kwargs["scenarios"])
    return kwargs


def _read_saved_rows(
    spark: SparkSession, result_dir: str, schema: StructType, num_rows: int
) -> DataFrame:
    """Read the first rows of a saved result to avoid recomputing it. Part file names sort in result order."""
    first_rows = []
    for path in sorted(glob(spark, f"{result_dir}/part-*")):
        if len(first_rows) > num_rows:
            break
        first_rows += (
            spark.read.schema(schema)
            .parquet(path)
            .limit(num_rows + 1)
            .toArrow()
            .to_pylist()
        )
    return create_local_df(spark, (row.values() for row in first_rows), schema)


def _run(args: argparse.Namespace) -> None:
    spark = build_session(args.master, dict(args.conf or []))
    with scratch_scope(spark):
        result = args.command(spark, **_build_command_kwargs(args))
        if args.save:
            result.write.parquet(args.save)
            result = _read_saved_rows(spark, args.save, result.schema, args.show)
        if args.show:
            result.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, optionally save its result, and print the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiprisk").setLevel(logging.INFO)
    try:
        _run(args)
    except (AnalysisException, FileNotFoundError) as error:
        raise SystemExit(f"shiprisk: {error}") from error
