"""Read and write CSV files with headers in a lossless dialect.

Quotes are escaped by doubling, not with a backslash. Whitespace is preserved. An unquoted empty
field is null and a quoted one is an empty string.

The caller chooses between two parsing modes. With ``multiline``, quoted values may contain line
breaks, and every record must use the same line ending as its file's header. Each file is parsed by
a single task, unless it is large and a pre-scan confirms that every line is a complete record.
Without ``multiline``, every line is a record regardless of its line ending, whitespace-only lines
are skipped, and large files are always split across tasks. Both modes skip empty lines.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from loanloom.functions.sql_text import quote

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless nullValue is non-empty. Unquoted empty fields
# are null regardless of nullValue, so use a random marker that will not appear in the data.
_UNUSED_NULL_MARKER = uuid.uuid4().hex

# Limit files to tens of megabytes, since a multiline CSV file can only be read by a single task.
_CELLS_PER_FILE = 4_000_000

_LARGE_FILE_BYTES = 2**27

_FIELD_PATTERN = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
# Matches lines that parse identically in both modes. The lookahead excludes whitespace-only lines.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?:(?=[\x00-\x20]*+[^\x00-\x20]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)?\r?\z"
)


class HeaderMismatch(ValueError):
    """Raised when the columns in a CSV header do not match the schema."""


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new folder of size-limited CSV files, each with an uppercase header."""
    writer = rows.toDF(*(name.upper() for name in rows.columns)).write.options(
        **_CSV_OPTIONS
    )
    writer.option(
        "maxRecordsPerFile", max(1, _CELLS_PER_FILE // len(rows.columns))
    ).csv(path)


def reader_options(multiline: bool) -> dict:
    """Return reader options that fail fast on a header mismatch or malformed value in any file."""
    return {
        **_CSV_OPTIONS,
        "multiLine": multiline,
        "nullValue": _UNUSED_NULL_MARKER,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }


def resolve_file_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool,
    further_columns: bool,
) -> StructType:
    """Return the files' schema in header order, matching column names case-insensitively.

    With ``further_columns``, columns not in ``schema`` get lowercase names and inferred types,
    which requires an extra scan. Otherwise they raise :class:`HeaderMismatch`.
    """
    reader = spark.read.options(**reader_options(multiline))
    header = [name.lower() for name in reader.csv(path).columns]
    fields = {field.name.lower(): field for field in schema}
    missing_cols = sorted(set(fields) - set(header))
    extra_cols = sorted(set(header) - set(fields))
    if missing_cols or (extra_cols and not further_columns):
        raise HeaderMismatch(
            f"the header of {path} lacks {missing_cols} and has the unknown columns {extra_cols}"
        )
    if extra_cols:
        inferred_df = reader.option("inferSchema", True).csv(path).toDF(*header)
        fields |= {
            name: StructField(name, _resolve_extra_column_type(inferred_df, name))
            for name in extra_cols
        }
    return StructType([fields[name] for name in header])


def _resolve_extra_column_type(inferred_df: DataFrame, name: str) -> DataType:
    """Return the data type for an undeclared column. All-null columns default to double."""
    data_type = inferred_df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return data_type
    if (
        isinstance(data_type, NumericType)
        or inferred_df.filter(f"{quote(name)} IS NOT NULL").isEmpty()
    ):
        return DoubleType()
    return StringType()


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in schema order, followed by any extra columns, and replace NaN with null."""
    select_exprs = []
    for name in dict.fromkeys([*schema.names, *rows.columns]):
        quoted_name = quote(name)
        is_double = rows.schema[name].dataType == DoubleType()
        select_exprs.append(
            f"nanvl({quoted_name}, NULL) AS {quoted_name}" if is_double else quoted_name
        )
    return rows.selectExpr(select_exprs)


def _should_read_by_line(spark: SparkSession, path: str) -> bool:
    """Return whether any file is too large for one task and every line is a complete record."""
    lines_df = spark.read.text(path, lineSep="\n")
    if lines_df.filter(f"_metadata.file_size > {_LARGE_FILE_BYTES}").isEmpty():
        return False
    return lines_df.filter(~lines_df.value.rlike(_COMPLETE_RECORD_PATTERN)).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    further_columns: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files. Without a schema, all types are inferred."""
    further_columns = further_columns or not schema
    schema = schema or StructType()
    multiline = multiline and not _should_read_by_line(spark, path)
    file_schema = resolve_file_schema(
        spark, path, schema, multiline=multiline, further_columns=further_columns
    )
    return conform_to_schema(
        spark.read.options(**reader_options(multiline)).schema(file_schema).csv(path),
        schema,
    )
