"""Union and join helpers."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, lit

from loanloom.functions.sql_text import quote


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Like :func:`union_tables`, with a leading column naming each row's source table."""
    return union_tables(
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def left_join_all(
    base_df: DataFrame, tables: Iterable[DataFrame], join_key: str
) -> DataFrame:
    """Left-join tables that have one row per join key; unmatched rows get nulls.

    All joins use the same key, which is the first output column, so ``base_df`` is shuffled once
    and aggregates on that key are not reshuffled. Each table is packed into a struct, which a
    join copies as a whole instead of column by column.
    """
    tables = [base_df, *tables]
    value_columns = [[name for name in df.columns if name != join_key] for df in tables]
    name_counts = Counter(name.lower() for names in value_columns for name in names)
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(f"more than one table has the columns {duplicates}")
    packed_dfs = (
        df.selectExpr(
            quote(join_key), f"struct({', '.join(map(quote, names))}) AS _table_{i}"
        )
        for i, (df, names) in enumerate(zip(tables, value_columns))
    )
    joined_df = reduce(
        lambda left, right: left.join(right, join_key, "left"), packed_dfs
    )
    return joined_df.select(
        quote(join_key), *(f"_table_{i}.*" for i in range(len(tables)))
    )


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` on all columns of ``keys_df``, treating nulls as equal."""
    aliases = {name: f"_unwanted_{name}" for name in keys_df.columns}
    join_conditions = [equal_null(name, alias) for name, alias in aliases.items()]
    return df.join(keys_df.withColumnsRenamed(aliases), join_conditions, "left_anti")
