"""Run a job on a folder of source tables: ``python -m loanloom JOB INPUT [OUTPUT] [options]``."""

import argparse
from collections.abc import Sequence

from loanloom.command_line import add_job_commands, run_job
from loanloom.jobs import JOBS
from loanloom.sources.folder import SourceFolder


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Credit-risk jobs on Spark."
    )
    for subparser in add_job_commands(parser, JOBS):
        csv_group = subparser.add_argument_group("reading CSV")
        csv_group.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="values may hold line breaks; without it, large files are split among tasks",
        )
        csv_group.add_argument(
            "--infer-schema", action="store_true", help="infer all column types"
        )
        csv_group.add_argument(
            "--schema",
            action="append",
            default=[],
            metavar="TABLE=DDL",
            help="a table's columns",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    options["input"] = SourceFolder(
        options["input"],
        multiline=options.pop("multiline"),
        infer_schema=options.pop("infer_schema"),
        schemas=dict(schema.split("=", 1) for schema in options.pop("schema")),
    )
    run_job(JOBS, options)
