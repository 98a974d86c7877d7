"""Helpers for writing Parquet tables and for materializing or caching intermediate results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.settings import unless_configured
from loanloom.storage.scratch import make_scratch_folder

_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in shared scratch storage so that it survives executor loss."""
    return write_table(rows, f"{make_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for the duration of a ``with`` block.

    Caching gives Spark accurate size statistics, so joins broadcast the DataFrame only if it is
    under the session's threshold. Lineage is preserved, and lost partitions are recomputed.
    """
    # Allow coalescing, or a small batch is cached and later written across all shuffle partitions.
    with unless_configured(rows.sparkSession, _COALESCE_CACHED_PARTITIONS, "true"):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def create_report_table(
    spark: SparkSession, records: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame from records and a DDL schema. Missing values become null."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
