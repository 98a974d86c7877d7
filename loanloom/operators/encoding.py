"""Fitting the levels of categorical columns and encoding them as numbers.

Strings match exactly: case, whitespace and Unicode form matter, and the empty string is a level.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanloom.functions.sql_text import array_literal, quote
from loanloom.operators.columns import melt_categories, string_columns
from loanloom.operators.combine import union_with_source
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.rollup import Segment

# Session config key and default for the maximum number of levels that may become columns.
MAX_LEVELS_SETTING = "spark.loanloom.maxLevels"
MAX_LEVELS = 100_000

_MOST_BYTES_TO_BROADCAST = 32 * 2**20
_BYTES_PER_ENTRY = 64
_SALT = "_salt"

Levels = dict[str, list[str]]


class TooManyLevelsError(ValueError):
    """Raised when cardinality is too high to one-hot encode, as with free text or identifiers."""


def count_levels(rows: DataFrame) -> DataFrame:
    """Return ``column_name``, ``category`` and ``n_rows`` for all string columns in one pass."""
    long_df = melt_categories(rows)
    return long_df.groupBy("column_name", "category").agg(count("*").alias("n_rows"))


def index_levels(rows: DataFrame) -> DataFrame:
    """Add a 0-based ``category_index`` to :func:`count_levels`: most frequent first, null last."""
    sort_key = struct(isnull("category"), -col("n_rows"), "category")
    counts_df = count_levels(rows)
    ranked_df = with_running_totals(
        counts_df.withColumn("one", lit(1)), ["column_name"], sort_key, ["one"]
    )
    return ranked_df.selectExpr(
        *counts_df.columns, "int(one_so_far - 1) AS category_index"
    )


def fit_levels_by_table(
    tables: Mapping[str, DataFrame], max_levels: int | None = None
) -> dict[str, Levels]:
    """Return non-null levels per table and string column, by descending count, then code point.

    The levels are needed to build query plans, so one job collects them for all tables. Exceeding
    ``max_levels`` in total (default: the session limit) raises an error instead of truncating.
    """
    levels_by_table = {
        name: {c: [] for c in string_columns(df)} for name, df in tables.items()
    }
    counts = {
        name: count_levels(df) for name, df in tables.items() if levels_by_table[name]
    }
    if not counts:
        return levels_by_table
    conf = next(iter(tables.values())).sparkSession.conf
    max_levels = max_levels or int(conf.get(MAX_LEVELS_SETTING, str(MAX_LEVELS)))
    levels = (
        union_with_source(counts, "table_name")
        .filter(isnotnull("category"))
        .take(max_levels + 1)
    )
    if len(levels) > max_levels:
        raise TooManyLevelsError(
            f"there are more than {max_levels} levels; see {MAX_LEVELS_SETTING}"
        )
    for level in sorted(levels, key=lambda level: (-level.n_rows, level.category)):
        levels_by_table[level.table_name][level.column_name].append(level.category)
    return levels_by_table


def fit_levels(rows: DataFrame, max_levels: int | None = None) -> Levels:
    """Run :func:`fit_levels_by_table` on a single table."""
    return fit_levels_by_table({"rows": rows}, max_levels)["rows"]


def level_index(column: str, levels: Sequence[str]) -> str:
    """Build SQL for a value's index in ``levels``; null and unseen values get ``len(levels)``."""
    position_sql = f"array_position({array_literal(levels, 'string')}, {quote(column)})"
    return f"int(pmod(coalesce({position_sql}, 0) - 1, {len(levels) + 1}))"


def with_indicators(rows: DataFrame, indicators: Mapping[str, Segment]) -> DataFrame:
    """Replace categorical columns with 0/1 indicator columns, one per named level."""
    flags = [
        f"int({level.condition}) AS {quote(name)}" for name, level in indicators.items()
    ]
    return rows.selectExpr("*", *flags).drop(
        *{level.column for level in indicators.values()}
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector. Parsing JSON is the only way to do so within the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    payload = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(payload)), StructType().add("vector", VectorUDT())
    ).vector


def with_one_hot(rows: DataFrame, levels: Levels, *, sparse: bool = False) -> DataFrame:
    """Add a one-hot encoded ``<column>_vec``. Null and unseen values encode as all zeros.

    It is an array or, if ``sparse``, an MLlib vector whose storage does not grow with cardinality.
    """

    def encode(column: str, column_levels: Sequence[str]) -> Column:
        n_levels = len(column_levels)
        index = level_index(column, column_levels)
        if sparse:
            indices = expr(f"array_remove(array({index}), {n_levels})")
            return sparse_vector(
                n_levels, indices, array_repeat(lit(1.0), F.size(indices))
            )
        # Every possible encoding is a slice of one constant array with 1.0 in the middle.
        template = array_literal([0.0] * n_levels + [1.0] + [0.0] * n_levels, "double")
        return expr(f"slice({template}, {n_levels + 1} - {index}, {n_levels})")

    return rows.withColumns(
        {f"{name}_vec": encode(name, values) for name, values in levels.items()}
    )


def apply_string_indexes(rows: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add ``<column>_idx`` for each string column, using a vocabulary from :func:`index_levels`.

    Null and unseen values map to the number of levels, and ``n_unseen`` counts each row's unseen
    values. The vocabulary may be any size: a column's levels are broadcast if their estimated
    size is small enough. Otherwise a salted join avoids skew by spreading any frequent value,
    whether known, null or unseen, across all tasks.
    """
    levels_df = vocabulary_df.filter(isnotnull("category"))
    estimated_bytes = F.sum(octet_length("category") + _BYTES_PER_ENTRY)
    summary_df = levels_df.groupBy("column_name").agg(
        struct(count("*"), estimated_bytes)
    )
    sizes_by_column = dict(summary_df.collect())
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        _SALT, pmod(xxhash64(*map(quote, rows.columns)), lit(n_salts))
    )
    encoded_df = salted_df
    index_exprs = {}
    unseen_flags = []
    for column in string_columns(rows):
        index_column = f"{column}_idx"
        n_levels, n_bytes = sizes_by_column.get(column, (0, 0))
        lookup_df = levels_df.filter(col("column_name") == column).select(
            "category", "category_index"
        )
        lookup_df = lookup_df.toDF(column, index_column)
        if n_bytes <= _MOST_BYTES_TO_BROADCAST:
            encoded_df = encoded_df.join(broadcast(lookup_df), column, "left")
        else:
            salted_lookup_df = (
                salted_df.select(quote(column), _SALT)
                .distinct()
                .join(lookup_df, column)
            )
            encoded_df = encoded_df.join(salted_lookup_df, [column, _SALT], "left")
        index_exprs[index_column] = expr(f"coalesce({quote(index_column)}, {n_levels})")
        unseen_flags.append(
            f"int({quote(column)} IS NOT NULL AND {quote(index_column)} IS NULL)"
        )
    n_unseen = expr(" + ".join(unseen_flags) or "0")
    return (
        encoded_df.drop(_SALT).withColumn("n_unseen", n_unseen).withColumns(index_exprs)
    )
