"""Expose job functions as CLI subcommands, mapping keyword-only parameters to options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from loanloom.storage.tables import write_table

_PREVIEW_ROWS = 20


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag, type=typing.get_args(parameter.annotation)[0])
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def add_job_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    """Register a subcommand for each job and return the subparsers."""
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="folder of source tables")
        subparser.add_argument(
            "output", nargs="?", help="folder for the results; else none is kept"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return list(subparsers.choices.values())


def run_job(jobs: Mapping[str, Callable], options: dict) -> None:
    """Run the job selected by the parsed options and show a preview of its result.

    If the job has no ``output_dir`` parameter and an output directory is given, the result is
    written to ``<output>/<job>``.
    """
    name, source_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = (
        SparkSession.builder.appName(f"loanloom {name}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    if "output_dir" in inspect.signature(jobs[name]).parameters:
        result_df = jobs[name](spark, source_dir, output_dir, **options)
    else:
        result_df = jobs[name](spark, source_dir, **options)
        result_df = (
            result_df
            if output_dir is None
            else write_table(result_df, f"{output_dir}/{name}")
        )
    result_df.show(_PREVIEW_ROWS)
