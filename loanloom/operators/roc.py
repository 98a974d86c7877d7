"""ROC curves and AUC for a binary (0/1) label.

The AUC is the fraction of positive-negative pairs in which the positive has the higher score,
with ties counting as half. Pairs are never materialized: rows are counted per distinct score,
which also collapses heavily tied scores, and the counts are accumulated in score order.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, try_divide, when

from loanloom.functions.arithmetic import round_half_away_from_zero
from loanloom.functions.sql_text import quote
from loanloom.operators.columns import POSITION, VALUE, melt, name_at_position
from loanloom.operators.ordering import (
    RANGE_BUCKET,
    with_range_buckets,
    with_running_totals,
    cumulative_window,
)
from loanloom.operators.quantiles import (
    compute_quantiles,
    collect_quantiles_by_position,
)

_CLASS_COUNT_COLUMNS = ("n_positive", "n_negative")
_TIED_PAIRS = "double(n_positive) * n_negative / 2 AS pairs_won"
_AUC = "try_divide(pairs_won, double(n_positive) * n_negative) AS auc"


def _count_by_class(
    df: DataFrame, score: str, label: str, group_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_columns, score).agg(
        expr(f"count(1) FILTER (WHERE {quote(label)} = 1) AS n_positive"),
        expr(f"count(1) FILTER (WHERE {quote(label)} = 0) AS n_negative"),
    )


def _merge_ranges(
    ranges_df: DataFrame, group_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Merge each group's disjoint score ranges into one row, summing their counts.

    In addition to the concordant pairs within its range, each positive outranks every negative
    in lower ranges.
    """
    count_columns = [
        name
        for name in ranges_df.columns
        if name not in (*group_columns, order_column, "pairs_won")
    ]
    return (
        ranges_df.withColumn(
            "reached",
            F.sum("n_negative").over(cumulative_window(group_columns, order_column)),
        )
        .groupBy(*group_columns)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in count_columns),
            expr(
                "sum(pairs_won + double(n_positive) * (reached - n_negative)) AS pairs_won"
            ),
        )
    )


def roc_auc(
    df: DataFrame, score: str, label: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc`` per group, which is null unless both classes have scores.

    ``n_positive`` and ``n_negative`` count rows with a non-null score. Rows with a null score are
    counted in ``unscored_positive`` and ``unscored_negative``.
    """
    bucketed_df = with_range_buckets(
        _count_by_class(df, score, label, group_columns), group_columns, score
    )
    has_score_sql = f"{quote(score)} IS NOT NULL"
    per_score_df = bucketed_df.selectExpr(
        *map(quote, [*group_columns, RANGE_BUCKET, score]),
        f"IF({has_score_sql}, n_positive, 0) AS n_positive",
        f"IF({has_score_sql}, n_negative, 0) AS n_negative",
        f"IF({has_score_sql}, 0, n_positive) AS unscored_positive",
        f"IF({has_score_sql}, 0, n_negative) AS unscored_negative",
    ).selectExpr("*", _TIED_PAIRS)
    per_bucket_df = _merge_ranges(per_score_df, [*group_columns, RANGE_BUCKET], score)
    return (
        _merge_ranges(per_bucket_df, group_columns, RANGE_BUCKET)
        .selectExpr("*", _AUC)
        .drop("pairs_won")
    )


def column_auc(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    group_columns: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Compute the exact AUC of each numeric column, identified by ``score_name``, in one pass.

    If ``decimals`` is set, values that are equal after rounding to that many places count as ties.
    """
    melted_df = melt(df, columns, keep=[*group_columns, label])
    if decimals is not None:
        melted_df = melted_df.withColumn(
            VALUE, round_half_away_from_zero(col(VALUE), decimals)
        )
    return roc_auc(melted_df, VALUE, label, [POSITION, *group_columns]).select(
        name_at_position(columns).alias("score_name"),
        *group_columns,
        *_CLASS_COUNT_COLUMNS,
        "auc",
    )


def roc_curves(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute true and false positive counts and rates per column and threshold.

    Each distinct score is a threshold; rows at or above it are predicted positive.
    """
    melted_df = melt(df, columns, keep=[label]).filter(isnotnull(VALUE))
    counts_df = _count_by_class(melted_df, VALUE, label, [POSITION])
    return with_running_totals(
        counts_df, [POSITION], desc(VALUE), _CLASS_COUNT_COLUMNS
    ).select(
        name_at_position(columns).alias("score_name"),
        col(VALUE).alias("threshold"),
        col("n_positive_so_far").alias("true_positives"),
        col("n_negative_so_far").alias("false_positives"),
        try_divide("n_positive_so_far", "n_positive_total").alias("tpr"),
        try_divide("n_negative_so_far", "n_negative_total").alias("fpr"),
    )


def binned_column_auc(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int = 1000
) -> DataFrame:
    """Estimate each column's AUC from at most ``max_bins`` bins, without shuffling input rows.

    Only pairs within the same bin can be misranked. Bin edges are quantiles of the positive
    class's scores and each edge value gets its own bin, so any other bin holds at most about
    ``2 / max_bins`` of the positives. This keeps the error near ``1 / max_bins`` regardless of
    class imbalance or ties.
    """
    if max_bins < 3:
        raise ValueError("an estimate needs at least three bins")
    positives_df = df.filter(col(label) == 1)
    bin_edges = collect_quantiles_by_position(
        compute_quantiles(positives_df, columns, (max_bins + 1) // 2)
    )

    def build_splits(position: int) -> list[float]:
        edges = [edge + 0.0 for edge in bin_edges.get(position) or [0.0]]
        next_floats = [math.nextafter(edge, math.inf) for edge in edges]
        return sorted({-math.inf, *edges, *next_floats, math.inf})

    score_columns = [f"_score_{position}" for position in range(len(columns))]
    bin_columns = [f"_bin_{position}" for position in range(len(columns))]
    bucketizer = Bucketizer(
        splitsArray=[build_splits(position) for position in range(len(columns))],
        inputCols=score_columns,
        outputCols=bin_columns,
    )
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
    scores_df = df.selectExpr(
        quote(label), *(f"{quote(name)} + 0D" for name in columns)
    )
    melted_df = melt(
        bucketizer.transform(scores_df.toDF(label, *score_columns)),
        bin_columns,
        keep=[label],
    )
    masked_labels_df = melted_df.withColumn(label, when(isnotnull(VALUE), col(label)))
    bin_counts_df = _count_by_class(
        masked_labels_df, VALUE, label, [POSITION]
    ).selectExpr("*", _TIED_PAIRS, "int(n_positive + n_negative > 0) AS n_bins")
    return _merge_ranges(bin_counts_df, [POSITION], VALUE).select(
        name_at_position(columns).alias("score_name"),
        *_CLASS_COUNT_COLUMNS,
        col("n_bins").cast("int"),
        expr(_AUC),
    )
