"""Batch and streaming readers for a folder of source tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loanloom.concurrency import run_in_parallel
from loanloom.functions.names import digest
from loanloom.operators.profiling import compute_fingerprint
from loanloom.sources import csv_files
from loanloom.sources.schemas import SCHEMAS, SOURCE_TABLES
from loanloom.storage import files

# By default, a file stream ignores files more than a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class SourceFolder:
    """A source path and its CSV read options. Every job accepts one in place of a path.

    ``multiline`` allows line breaks in values; disable it to split large files across tasks.
    ``schemas`` overrides declared table schemas with DDL strings, and ``infer_schema`` ignores
    all declared schemas. ``further_columns`` allows extra columns and infers their types.
    """

    path: str
    multiline: bool = True
    further_columns: bool = True
    infer_schema: bool = False
    schemas: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, folder: "SourceDir") -> "SourceFolder":
        return folder if isinstance(folder, cls) else cls(str(folder))

    def schema(self, table: str) -> StructType:
        if table in self.schemas:
            return StructType.fromDDL(self.schemas[table].lower())
        return StructType() if self.infer_schema else SCHEMAS[table]


SourceDir = str | SourceFolder


class Sources:
    """Loads tables by name from a source folder.

    A table is a file or folder named ``<name>.parquet``, ``<name>`` (also Parquet) or
    ``<name>.csv``, matched case-insensitively. Parquet uses its embedded schema, and CSV is read
    with the :class:`SourceFolder` options. Column names are lowercased for both formats.
    """

    def __init__(self, spark: SparkSession, folder: SourceDir):
        self.spark = spark
        self._options = SourceFolder.of(folder)
        self.folder = str(self._options.path).rstrip("/")
        self._entries = {
            name.lower(): name for name in files.list_folder(spark, self.folder)
        }
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def __contains__(self, table: str) -> bool:
        return any(name in self._entries for name in _candidate_file_names(table))

    def tables(self, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
        """Load multiple tables by name, listing their files in parallel."""
        names = list(names)
        run_in_parallel(self.spark, self.__getitem__, set(names) - set(self._opened))
        return {name: self[name] for name in names}

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        path = self._path(table)
        reader, stream_path = create_stream_reader(self.spark, path, files_per_batch)
        if not _is_csv(path):
            return reader.schema(self[table].schema).parquet(stream_path)
        schema = self._options.schema(table)
        reader.schema(
            csv_files.resolve_file_schema(
                self.spark, path, schema, **self._csv_options()
            )
        )
        df = reader.options(**csv_files.reader_options(self._options.multiline)).csv(
            stream_path
        )
        return csv_files.conform_to_schema(df, schema)

    def listing(self, names: Iterable[str]) -> DataFrame:
        """Return the ``path``, ``size`` and ``modified`` time of every file in the given tables."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([self._path(name) for name in names]).selectExpr(
            "_metadata.file_path AS path",
            "length AS size",
            "unix_millis(modificationTime) AS modified",
        )

    def identity(self, names: Iterable[str] = SOURCE_TABLES) -> str:
        """Return a fingerprint of the tables' file metadata and read options.

        Call this before reading the tables, so that a file arriving in between can only make
        current output appear stale, never stale output appear current.
        """
        return digest(compute_fingerprint(self.listing(names)), self._options)

    def _path(self, table: str) -> str:
        for name in _candidate_file_names(table):
            if name in self._entries:
                return f"{self.folder}/{self._entries[name]}"
        raise FileNotFoundError(f"{self.folder} holds no table {table}")

    def _csv_options(self) -> dict:
        allow_extra_cols = self._options.further_columns or self._options.infer_schema
        return {
            "multiline": self._options.multiline,
            "further_columns": allow_extra_cols,
        }

    def _open(self, table: str) -> DataFrame:
        path = self._path(table)
        if _is_csv(path):
            schema = self._options.schema(table)
            return csv_files.read_csv(self.spark, path, schema, **self._csv_options())
        df = self.spark.read.parquet(path)
        lowercase_cols = [name.lower() for name in df.columns]
        return df if lowercase_cols == df.columns else df.toDF(*lowercase_cols)


def create_stream_reader(
    spark: SparkSession, path: str, files_per_batch: int
) -> tuple[DataStreamReader, str]:
    """Return a stream reader for a table's existing and new files, and the path to load."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    parent, _, name = path.rpartition("/")
    # A file stream requires a folder or glob pattern, so express a single file as a glob.
    return reader, path if files.is_folder(spark, path) else f"{parent}/{{{name}}}"


def _candidate_file_names(table: str) -> tuple[str, ...]:
    return f"{table}.parquet", table, f"{table}.csv"


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")
