"""Selecting, renaming and reshaping columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode_outer
from pyspark.sql.types import DataType, NumericType, StringType

from loanloom.functions.names import clean_name, deduplicate_names
from loanloom.functions.sql_text import array_literal, array_of, quote

POSITION = "_position"
VALUE = "_value"


def columns_of_type(
    df: DataFrame, data_type: type[DataType], without: Collection[str] = ()
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in without
    ]


def numeric_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, NumericType, without)


def string_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, StringType, without)


def columns_matching(
    df: DataFrame, substring: str, but_not: str | None = None
) -> list[str]:
    """Return the column names containing ``substring``, excluding any containing ``but_not``."""
    return [
        name
        for name in df.columns
        if substring in name and not (but_not and but_not in name)
    ]


def sanitize_names(df: DataFrame) -> DataFrame:
    """Restrict column names to ASCII letters, digits and underscores, keeping them unique."""
    safe_names = deduplicate_names(
        [clean_name(name) for name in df.columns], df.columns
    )
    return df if safe_names == df.columns else df.toDF(*safe_names)


def pack_columns(columns: Sequence[str], element_type: str = "double") -> Column:
    """Combine the columns into one array, preserving nulls."""
    return expr(array_of(map(quote, columns), element_type))


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``columns`` into rows of ``keep``, :data:`POSITION` and :data:`VALUE`.

    Each row carries its column's position instead of its name, which keeps later shuffles small.
    Use :func:`name_at_position` to recover the name.
    """
    # Build the array in a separate projection so the explode uses codegen at any table width.
    packed_df = df.select(*keep, pack_columns(columns).alias("_cells"))
    long_df = packed_df.select(*keep, posexplode_outer("_cells").alias(POSITION, VALUE))
    return long_df if columns else long_df.filter("false")


def name_at_position(columns: Sequence[str]) -> Column:
    return expr(f"{array_literal(columns, 'string')}[{POSITION}]")


def melt_categories(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the string columns into rows of ``keep``, ``column_name`` and ``category``."""
    category_columns = [quote(name) for name in string_columns(df, without=keep)]
    return df.unpivot(list(keep), category_columns, "column_name", "category")
