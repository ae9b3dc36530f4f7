"""Command-line interface: ``python -m tallyvault <job> --source <folder> [--target <folder>] ...``.

Each job is a subcommand whose options come from its function signature. The run time defaults to now.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from tallyvault.functions.clock import run_timestamp
from tallyvault.plans import (
    accounts,
    catalog,
    change_log,
    customers,
    estimates,
    master_data,
    model_loads,
    models,
    operational,
    phone_mart,
    quality,
    reports,
    tracing,
    warehouse,
)
from tallyvault.session import build_session
from tallyvault.sources.folders import temporary_steps
from tallyvault.streaming import backfills, live

JOB_MODULES = (
    warehouse,
    reports,
    change_log,
    operational,
    phone_mart,
    customers,
    model_loads,
    accounts,
    catalog,
    quality,
    master_data,
    models,
    estimates,
    tracing,
    backfills,
    live,
)

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    bool: bool,
    datetime: datetime.fromisoformat,
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = list(inspect.signature(job).parameters.values())
    return [
        parameter
        for parameter in parameters[1:]
        if parameter.kind is not parameter.VAR_KEYWORD
    ]


def _converter(option: inspect.Parameter) -> Callable | None:
    base_type, *_ = get_args(option.annotation) or [option.annotation]
    return _CONVERTERS.get(base_type)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``spark`` followed only by CLI-parsable parameters."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and all(map(_converter, _get_job_options(function)))
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyvault", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            converter = _converter(option)
            if converter is bool:
                subparser.add_argument(flag, action="store_true")
            elif option.name == "run_time":
                subparser.add_argument(
                    flag, type=converter, default=run_timestamp(), help="default: now"
                )
            elif option.default is option.empty:
                subparser.add_argument(flag, type=converter, required=True)
            else:
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=option.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyvault").setLevel(logging.INFO)
    spark = build_session()
    with temporary_steps(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=40)
