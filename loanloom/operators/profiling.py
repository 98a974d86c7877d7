"""Column and key profiling. Each function scans the table once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit

from loanloom.functions.sql_text import quote, text_literal
from loanloom.operators.columns import (
    POSITION,
    VALUE,
    melt,
    name_at_position,
    numeric_columns,
)
from loanloom.operators.rollup import Statistic, aggregate_by_key
from loanloom.operators.sharding import SHARD, with_shards

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _column_metrics_sql(metric_templates: Mapping[str, str]) -> str:
    """Build SQL for an array with one struct per column, holding ``column_name`` and metrics."""
    structs = (
        f"struct({text_literal(column)} AS column_name, {template.format(x=quote(column))})"
        for column, template in metric_templates.items()
    )
    return f"array({', '.join(structs)})"


def _aggregate_columns(df: DataFrame, metric_templates: Mapping[str, str]) -> DataFrame:
    """Return one row of aggregates per column. Templates refer to the column as ``{x}``."""
    return df.selectExpr(f"{_column_metrics_sql(metric_templates)} AS columns").select(
        inline("columns")
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Rank columns containing nulls by descending null count, rounding percentages half to even."""
    null_counts_sql = _column_metrics_sql(
        dict.fromkeys(df.columns, "count(1) - count({x}) AS nulls")
    )
    ranked_columns_sql = """array_sort(transform(
        filter(columns, c -> c.nulls > 0), c -> struct(-c.nulls, c.column_name, c.nulls)
    ))"""
    # Decimal division is precise enough to distinguish exact rounding ties from near ties.
    percent_sql = "CAST(nulls AS decimal(16, 0)) * 100 / CAST(n_rows AS decimal(16, 0))"
    return (
        df.selectExpr("count(1) AS n_rows", f"{null_counts_sql} AS columns")
        .selectExpr("n_rows", f"{ranked_columns_sql} AS gaps")
        .selectExpr("*", "posexplode(gaps) AS (place, gap)")
        .select("*", "gap.column_name", "gap.nulls")
        .selectExpr(
            "column_name",
            "nulls AS missing_values",
            f"double(bround({percent_sql}, 2)) AS percent_missing",
            "place + 1 AS missing_rank",
            f"{len(df.columns)} AS n_columns",
            "size(gaps) AS n_columns_missing",
        )
    )


def count_sentinels(df: DataFrame, sentinel: int) -> DataFrame:
    """List numeric columns containing the sentinel, with null counts before and after nulling it."""
    counts_template = (
        f"count(1) FILTER (WHERE {{x}} = {sentinel:d}) AS n_sentinel, "
        "count(1) - count({x}) AS n_missing"
    )
    return (
        _aggregate_columns(df, dict.fromkeys(numeric_columns(df), counts_template))
        .filter("n_sentinel > 0")
        .selectExpr("*", "n_sentinel + n_missing AS n_missing_after")
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a copy of a table with its source.

    ``control_total`` sums absolute values for numeric columns and lengths for string columns.
    """

    def build_template(data_type: str) -> str:
        magnitude_sql = "length({x})" if data_type == "string" else "abs(double({x}))"
        return (
            f"{text_literal(data_type)} AS data_type, count(1) AS n_rows, "
            "count(1) - count({x}) AS n_missing, "
            f"coalesce(double(sum({magnitude_sql})), 0D) AS control_total"
        )

    return _aggregate_columns(
        df, {name: build_template(data_type) for name, data_type in df.dtypes}
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    # Hashing first lets one sketch type handle every data type and ensures empty strings count.
    quoted_columns = [quote(name) for name in df.columns]
    hashed_df = df.selectExpr(
        *(f"IF({c} IS NULL, NULL, xxhash64({c})) AS {c}" for c in quoted_columns)
    )
    partial_aggs = (
        expr(
            f"struct(count({c}) AS n, hll_sketch_agg({c}, {_SKETCH_BITS}) AS sketch) AS {c}"
        )
        for c in quoted_columns
    )
    merge_template = (
        "coalesce(sum({x}.n), 0) AS n_values, "
        "hll_sketch_estimate(hll_union_agg({x}.sketch, true)) AS approx_distinct"
    )
    per_shard_df = with_shards(hashed_df).groupBy(SHARD).agg(*partial_aggs)
    return _aggregate_columns(per_shard_df, dict.fromkeys(df.columns, merge_template))


def summarize_by_group(
    df: DataFrame, columns: Sequence[str], group_column: str
) -> DataFrame:
    """Compute the null count, min, max, mean and variance of each numeric column per group."""
    value_stats = [
        Statistic(f"{name}_value", name, VALUE)
        for name in ("min", "max", "mean", "var")
    ]
    count_stats = [Statistic("n_rows", "size"), Statistic("n_values", "count", VALUE)]
    return aggregate_by_key(
        melt(df, columns, keep=[group_column]),
        [POSITION, group_column],
        count_stats + value_stats,
    ).select(
        name_at_position(columns).alias("feature"),
        group_column,
        "n_rows",
        expr("n_rows - n_values AS n_missing"),
        *(statistic.name for statistic in value_stats),
    )


def audit_foreign_key(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Summarize orphaned foreign keys, duplicate rows and the most frequent key in one row."""
    row_counts_df = df.groupBy(*map(quote, df.columns)).agg(count("*").alias("_copies"))
    per_key_df = row_counts_df.groupBy(key).agg(
        F.sum("_copies").alias("key_rows"), count("*").alias("distinct_rows")
    )
    parent_keys_df = parent_df.select(key).distinct().withColumn("known", lit(True))
    top_key_sql = f"min(struct(-key_rows, {quote(key)} AS key))"
    return per_key_df.join(parent_keys_df, key, "left").selectExpr(
        "coalesce(sum(key_rows), 0) AS n_rows",
        "count(1) AS n_keys",
        "count(1) - count(known) AS n_orphan_keys",
        "coalesce(sum(key_rows) FILTER (WHERE known IS NULL), 0) AS n_orphan_rows",
        "coalesce(sum(key_rows - distinct_rows), 0) AS n_repeated_rows",
        f"{top_key_sql}.key AS top_key",
        "max(key_rows) AS top_key_rows",
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return a short checksum of the table's contents that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs_sql = ", ".join(
        f"{column}, {column} IS NULL" for column in map(quote, df.columns)
    )
    checksum_sql = (
        f"coalesce(sum(CAST(xxhash64({hash_inputs_sql}) AS decimal(28, 0))), 0)"
    )
    row_count, digest = df.selectExpr("count(1)", checksum_sql).first()
    return f"{row_count}-{int(digest) % 2**64:016x}"
