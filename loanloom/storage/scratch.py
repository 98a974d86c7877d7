"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A session that names none works under its warehouse, which all executors share as well.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from loanloom.storage import files


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = files.make_temp_folder(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
    if not sc.getCheckpointDir():
        # MLlib only truncates lineage in long boosting runs if the context has a checkpoint dir.
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is removed when the Spark application ends."""
    return files.make_temp_folder(spark, _get_scratch_root(spark))


@contextmanager
def brief_scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty folder on shared storage that is removed when the context exits."""
    with files.folder_for_block(spark, _get_scratch_root(spark)) as folder:
        yield folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output folder: ``output_dir`` if given, otherwise a new scratch folder."""
    return (
        make_scratch_folder(spark)
        if output_dir is None
        else str(output_dir).rstrip("/")
    )
