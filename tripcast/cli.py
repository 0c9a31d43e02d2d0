"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tripcast.plans import (
    activity,
    audits,
    backtests,
    evaluation,
    exploration,
    features,
    ingestion,
    retraining,
    scoring,
    screening,
    training,
    users,
)
from tripcast.session import build_session
from tripcast.streaming import backfill

JOB_MODULES = (
    ingestion,
    audits,
    exploration,
    screening,
    users,
    activity,
    features,
    training,
    retraining,
    backtests,
    scoring,
    evaluation,
    backfill,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only ``spark`` and ``data_dir``, excluding readers."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith(
                ("_", "read_")
            ):
                jobs[name.replace("_", "-")] = function
    return jobs


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tripcast", description="Predict where new users will book first."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                option, default=param.default, **_infer_argument_options(param.default)
            )
        subparser.add_argument(
            "--result", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print so many rows"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job, result_dir, n_rows = (options.pop(name) for name in ("job", "result", "show"))
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = job(build_session(spark_conf), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(n_rows, truncate=40)


def _infer_argument_options(default: object) -> dict:
    """Infer ``add_argument`` keyword arguments from a parameter's default value."""
    if default is None:
        return {
            "metavar": "PATH",
            "help": "optional; output otherwise goes to the shared folder",
        }
    base_options = {"help": "default: %(default)s"}
    if isinstance(default, bool):
        return base_options | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, Mapping | tuple):
        return base_options | {"type": json.loads, "metavar": "JSON"}
    if isinstance(default, int | float):
        return base_options | {"type": type(default)}

    def parse_overrides(text: str) -> object:
        try:
            return default.updated(json.loads(text))
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return base_options | {"type": parse_overrides, "metavar": "JSON"}
