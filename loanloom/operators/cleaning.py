"""Row filters and cleanup of sentinel and infinite values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnotnull, isnull
from pyspark.sql.types import FractionalType

from loanloom.functions.sql_text import is_finite, quote
from loanloom.operators.columns import (
    VALUE,
    columns_of_type,
    melt,
    name_at_position,
    numeric_columns,
)


def exclude_value(
    df: DataFrame, column: str, value: str, *, keep_null: bool
) -> DataFrame:
    """Drop rows where ``column`` equals ``value``, and where it is null unless ``keep_null``."""
    col = F.col(column)
    return df.filter(~col.eqNullSafe(value) if keep_null else col != value)


def split_by_label(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into labelled and unlabelled rows."""
    return df.filter(isnotnull(label)), df.filter(isnull(label))


def sentinel_to_null(
    df: DataFrame,
    sentinel: int,
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Replace a sentinel value with null in ``columns`` (default: all numeric columns).

    ``count_as`` names an extra column that counts the replacements in each row.
    """
    columns = numeric_columns(df) if columns is None else columns
    quoted = {name: quote(name) for name in columns}
    updates = {
        name: expr(f"nullif({col}, {sentinel:d})") for name, col in quoted.items()
    }
    if count_as:
        match_flags = (f"int({col} <=> {sentinel:d})" for col in quoted.values())
        updates[count_as] = expr(" + ".join(match_flags) or "0")
    return df.withColumns(updates)


def find_infinities(df: DataFrame, label: str) -> DataFrame:
    """Return one row per column containing infinities, with labelled and unlabelled counts.

    ``dropped`` flags the columns to remove. It depends only on labelled rows, so the data to be
    scored cannot influence feature selection.
    """
    columns = columns_of_type(df, FractionalType)
    return (
        melt(df, columns, keep=[label])
        .filter(f"NOT {is_finite(VALUE)}")
        .groupBy(name_at_position(columns).alias("column_name"))
        .agg(
            count(label).alias("n_labelled"),
            count_if(isnull(label)).alias("n_unlabelled"),
        )
        .withColumn("dropped", F.col("n_labelled") > 0)
    )


def remove_infinities(df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Drop the columns flagged by :func:`find_infinities` and set other infinities to null."""
    drop_flags = report_df.select("column_name", "dropped").collect()
    retained = {name: quote(name) for name, dropped in drop_flags if not dropped}
    updates = {
        name: expr(f"IF({is_finite(x)}, {x}, NULL)") for name, x in retained.items()
    }
    return df.withColumns(updates).drop(
        *(name for name, dropped in drop_flags if dropped)
    )
