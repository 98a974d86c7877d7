"""Medians and quantiles for multiple columns at once. Nulls are ignored throughout."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnotnull, sort_array

from loanloom.functions.sql_text import array_literal, quote
from loanloom.operators.columns import POSITION, VALUE, melt, name_at_position
from loanloom.operators.folds import FOLD
from loanloom.operators.ordering import with_running_totals, cumulative_window
from loanloom.operators.sharding import SHARD, with_shards

# With this grid size and a sketch accuracy four times as high, the rank error is at most
# 0.075% of the row count.
_GRID_POINTS = 1000

# The quantiles adjacent to the median are 0.2% away from it in rank, well beyond that error.
_BRACKET_STEPS = 500


def compute_quantiles(
    rows: DataFrame, columns: Sequence[str], n_steps: int
) -> DataFrame:
    """Return each column's ``n_values`` and quantile at each ``step`` from 1 to ``n_steps - 1``.

    Every quantile is an observed value, with a rank error of at most 0.075% and less than half
    a step. Sketches are merged per shard, so no single task receives a sketch from every file.
    """
    n_points = max(_GRID_POINTS, 2 * n_steps)
    grid_df = _quantile_grid(rows, columns, [], n_points).filter(isnotnull(VALUE))
    weight_columns = {
        "reached": F.sum("weight").over(cumulative_window([POSITION], VALUE)),
        "total": F.sum("weight").over(Window.partitionBy(POSITION)),
    }
    first_step_sql = f"int((reached - weight) * {n_steps:d}BD DIV total) + 1"
    last_step_sql = f"least(int(reached * {n_steps:d}BD DIV total), {n_steps - 1})"
    return (
        grid_df.withColumns(weight_columns)
        .filter(f"{first_step_sql} <= {last_step_sql}")
        .selectExpr(
            POSITION,
            f"total DIV {n_points} AS n_values",
            f"explode(sequence({first_step_sql}, {last_step_sql})) AS step",
            VALUE,
        )
    )


def collect_quantiles_by_position(quantiles_df: DataFrame) -> dict[int, list[float]]:
    """Collect :func:`compute_quantiles` output into a sorted list per column that has values."""
    return dict(
        quantiles_df.groupBy(POSITION).agg(sort_array(collect_list(VALUE))).collect()
    )


def lower_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact lower median, omitting columns with no non-null values.

    The first pass uses a sketch to bound the median. Clamping values to those bounds preserves
    the median but collapses nearly all of them into two counts, so the exact second pass only
    has to sort a fraction of a percent of the values.
    """
    if not columns:
        return {}
    is_adjacent_to_median = F.abs(col("step") - _BRACKET_STEPS // 2) == 1
    bounds = collect_quantiles_by_position(
        compute_quantiles(rows, columns, _BRACKET_STEPS).filter(is_adjacent_to_median)
    )
    if not bounds:
        return {}
    bounds_sql = array_literal(
        [bounds.get(position) for position in range(len(columns))], "array<double>"
    )
    clamped_sql = f"least(greatest({VALUE}, {bounds_sql}[{POSITION}][0]), {bounds_sql}[{POSITION}][1])"
    melted_df = melt(rows, columns).filter(isnotnull(VALUE))
    counts_df = melted_df.groupBy(POSITION, expr(clamped_sql).alias(VALUE)).count()
    medians_df = (
        with_running_totals(counts_df, [POSITION], VALUE, ["count"])
        .filter(
            "2 * (count_so_far - count) < count_total AND count_total <= 2 * count_so_far"
        )
        .select(name_at_position(columns), VALUE)
    )
    return dict(medians_df.collect())


def compute_bin_edges(
    rows: DataFrame, columns: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each column and bin count.

    One sketch per column is reused for all bin counts, and every edge is an observed value.
    """
    n_steps = math.lcm(*bin_counts)
    return (
        compute_quantiles(rows, columns, n_steps)
        .selectExpr("*", f"explode({array_literal(bin_counts, 'int')}) AS max_bins")
        .filter(f"step * max_bins % {n_steps} = 0")
        .select(
            name_at_position(columns).alias("feature"),
            "max_bins",
            expr(f"int(step * max_bins DIV {n_steps}) AS border_no"),
            "n_values",
            col(VALUE).alias("border"),
        )
    )


def _quantile_grid(
    rows: DataFrame,
    columns: Sequence[str],
    group_columns: Sequence[str],
    n_points: int = _GRID_POINTS,
) -> DataFrame:
    """Return evenly spaced quantiles per group and column, weighted by the rows they represent.

    An extra row with a null value and zero weight holds the null count.
    """
    midpoints_sql = array_literal(
        [(step + 0.5) / n_points for step in range(n_points)], "double"
    )
    summaries_sql = ", ".join(
        f"struct(count({column}) AS n_values, count(1) - count({column}) AS n_nulls, "
        f"percentile_approx(double({column}), {midpoints_sql}, {4 * n_points}) AS points)"
        for column in map(quote, columns)
    )
    return (
        with_shards(rows)
        .groupBy(*group_columns, SHARD)
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(*group_columns, f"posexplode(summaries) AS ({POSITION}, summary)")
        .select(*group_columns, POSITION, "summary.*")
        .selectExpr(
            "*", f"explode(array_append(coalesce(points, array()), NULL)) AS {VALUE}"
        )
        .groupBy(*group_columns, POSITION, VALUE)
        .agg(
            expr(f"sum(IF({VALUE} IS NULL, 0, n_values)) AS weight"),
            expr(f"sum(IF({VALUE} IS NULL, n_nulls, 0)) AS n_nulls"),
        )
    )


def compute_out_of_fold_medians(
    rows: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute the approximate out-of-fold median and in-fold null count per column and fold.

    Each value is sketched once, within its own fold. The small grids of the other folds are then
    merged, so ``fill_value`` approximates the true median with a rank error of at most 0.075%.
    """
    grid_df = _quantile_grid(rows, columns, [FOLD]).withColumnRenamed(FOLD, "own_fold")
    exploded_df = grid_df.selectExpr(
        "*", f"explode(sequence(1, {n_folds:d})) AS {FOLD}"
    ).selectExpr(
        POSITION,
        FOLD,
        VALUE,
        f"IF(own_fold = {FOLD}, 0, weight) AS weight",
        f"IF(own_fold = {FOLD}, n_nulls, 0) AS n_nulls",
    )
    group_columns = [POSITION, FOLD]
    cumulative_weight = F.sum("weight").over(cumulative_window(group_columns, VALUE))
    total_weight = F.sum("weight").over(Window.partitionBy(*group_columns))
    return (
        exploded_df.withColumn(
            "past_middle", (col("weight") > 0) & (2 * cumulative_weight >= total_weight)
        )
        .groupBy(*group_columns)
        .agg(
            expr(f"sum(weight) DIV {_GRID_POINTS} AS n_values"),
            expr(f"min({VALUE}) FILTER (WHERE past_middle) AS fill_value"),
            F.sum("n_nulls").alias("n_to_fill"),
        )
        .select(name_at_position(columns).alias("feature"), "*")
        .drop(POSITION)
    )
