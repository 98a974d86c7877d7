"""Numbered output folders for jobs that may be interrupted or rerun with different input."""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from loanloom.storage import files

SETTINGS_FILE = "settings.json"

_PREFIX = "run-"


def _list_run_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = (
        name for name in files.list_folder(spark, folder) if name.startswith(_PREFIX)
    )
    return sorted((int(name.removeprefix(_PREFIX)) for name in names), reverse=True)


def find_latest_run(spark: SparkSession, folder: str) -> str | None:
    """Return the folder of the latest completed run, or ``None`` if no run has completed."""
    run_dirs = (
        f"{folder}/{_PREFIX}{number}" for number in _list_run_numbers(spark, folder)
    )
    return next(
        (
            run_dir
            for run_dir in run_dirs
            if files.exists(spark, f"{run_dir}/{SETTINGS_FILE}")
        ),
        None,
    )


def get_or_create_run(
    spark: SparkSession,
    folder: str,
    settings: Mapping,
    write_outputs: Callable[[str], None],
) -> str:
    """Return the folder of a completed run with ``settings``, which must also identify its input.

    Reuses the latest completed run if its settings match; otherwise calls ``write_outputs`` with
    a new folder. The settings file is written last as a completion marker, so an interrupted run
    is never treated as complete and never blocks a retry.
    """
    latest_run_dir = find_latest_run(spark, folder)
    if (
        latest_run_dir
        and files.read_json(spark, f"{latest_run_dir}/{SETTINGS_FILE}") == settings
    ):
        return latest_run_dir
    run_dir = (
        f"{folder}/{_PREFIX}{max(_list_run_numbers(spark, folder), default=0) + 1}"
    )
    write_outputs(run_dir)
    files.publish_json(spark, f"{run_dir}/{SETTINGS_FILE}", settings)
    return run_dir
