"""Temporary Spark session defaults that never override the user's configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def unless_configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the context, unless it is already set."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
