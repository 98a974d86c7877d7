"""Track which files of an append-only table were ingested by each job run."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.sources.folder import Sources
from loanloom.storage import files

_log = logging.getLogger(__name__)


class IngestedBatches(NamedTuple):
    """A table's rows split by ingestion batch, and the folder for state derived from them."""

    folder: str
    batches: list[DataFrame]


def register_new_files(sources: Sources, table: str, folder: str) -> IngestedBatches:
    """Record the table's new files as a new batch and return all batches so far.

    Batch order and contents are stable across runs. If a previously ingested file is modified
    or deleted, that guarantee no longer holds, so tracking restarts in a new subfolder.
    """
    spark = sources.spark
    current_files = set(map(tuple, sources.listing([table]).collect()))
    generation = max(map(int, files.list_folder(spark, folder)), default=1)
    log_dir = f"{folder}/{generation}/arrivals"
    manifests = (
        files.read_json(spark, f"{log_dir}/{name}")
        for name in files.list_folder(spark, log_dir)
    )
    batches = [set(map(tuple, manifest)) for manifest in manifests]
    if not current_files.issuperset(set().union(*batches)):
        _log.warning("files of %s have changed, so all of it is read again", table)
        generation, batches = generation + 1, []
    new_files = current_files.difference(*batches)
    if new_files or not batches:
        batches.append(new_files)
        manifest_path = f"{folder}/{generation}/arrivals/{len(batches):010d}.json"
        files.publish_json(spark, manifest_path, sorted(new_files))
    df = sources[table]
    file_path_col = col("_metadata.file_path")
    batch_dfs = [
        df.filter(file_path_col.isin([path for path, *_ in batch])) for batch in batches
    ]
    return IngestedBatches(f"{folder}/{generation}", batch_dfs)
