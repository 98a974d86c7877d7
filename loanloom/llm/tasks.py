"""Helpers for running Python on executors over size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.documents import TEXT
from loanloom.storage import files
from loanloom.storage.scratch import make_scratch_folder

# Large enough to amortise NumPy overhead, small enough to keep temporaries cache-friendly.
CHUNK_BYTES = 2**19

_PACKAGE = __name__.partition(".")[0]
_MIN_ROW_BYTES = 64

# Each batch is buffered off-heap by the executor, and several more times by the Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

# Vectored reads load a row group's texts through a single off-heap buffer that each reader thread
# then retains, using up memory that the Python workers need.
_VECTORED_READ_SETTING = "parquet.hadoop.vectored.io.enabled"

_prepared_contexts = weakref.WeakSet()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so that it does not have to be installed on them.

    Also limits Arrow batches to 4 MiB and disables vectored Parquet reads, unless the session
    already sets these options. The settings are not restored, since results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    config_keys = (_VECTORED_READ_SETTING, f"spark.hadoop.{_VECTORED_READ_SETTING}")
    if all(spark.conf.get(key, None) is None for key in config_keys):
        spark.conf.set(_VECTORED_READ_SETTING, "false")
    if spark.sparkContext in _prepared_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{make_scratch_folder(spark)}/{_PACKAGE}-tasks.zip"
    files.write_bytes_atomically(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(values: Mapping, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists keyed by column name. Missing columns are null."""
    n_rows = len(next(iter(values.values())))

    def build_column(field: pa.Field) -> pa.Array:
        value = values.get(field.name)
        if value is None:
            return pa.nulls(n_rows, field.type)
        if isinstance(value, np.ndarray) and value.dtype == np.uint64:
            value = value.view(np.int64)
        is_arrow = isinstance(value, pa.Array)
        return value.cast(field.type) if is_arrow else pa.array(value, field.type)

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _MIN_ROW_BYTES
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[TEXT], chunk_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until they reach ``target_size``, measured in rows by default."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += size_fn(batch)
        if size >= target_size:
            merged = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield merged
    if size:
        yield pa.concat_batches(buffer)


def split_batch(batch: pa.RecordBatch, n_rows: int = 2**16) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``n_rows``, small enough to return to the executor."""
    return (batch.slice(start, n_rows) for start in range(0, len(batch), n_rows))


def map_batches(df: DataFrame, transform: Callable, schema_ddl: str) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, making this package importable on the executors."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        # Workers are reused across tasks, and Arrow would retain freed memory while they are idle.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema_ddl)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Mapping],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Chunk rows by ``text`` size and apply ``transform``, which returns output columns by name."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def transform_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield from split_batch(to_record_batch(transform(chunk), schema))

    return map_batches(df, transform_chunks, schema_ddl)
