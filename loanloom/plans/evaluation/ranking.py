"""Evaluate how well external credit scores rank bad loans, as a baseline for models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, expr, try_divide

from loanloom.operators import roc
from loanloom.operators.columns import melt_categories
from loanloom.operators.folds import FOLD, N_FOLDS, with_modulo_folds
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, TARGET


def roc_auc(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    scores: tuple[str, ...] = EXTERNAL_SCORES,
) -> DataFrame:
    """Compute each score's exact ROC AUC over labelled applicants, ignoring null scores."""
    return roc.column_auc(
        Sources(spark, source_dir)["application_train"], scores, TARGET
    )


def binned_roc_auc(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    scores: tuple[str, ...] = EXTERNAL_SCORES,
    max_bins: int = 1000,
) -> DataFrame:
    """Estimate each score's ROC AUC from a histogram to avoid sorting the rows."""
    train_df = Sources(spark, source_dir)["application_train"]
    return roc.binned_column_auc(train_df, scores, TARGET, max_bins)


def roc_curve_points(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    scores: tuple[str, ...] = EXTERNAL_SCORES,
) -> DataFrame:
    """Compute each score's ROC curve, counting the bad and good loans rejected per threshold."""
    return roc.roc_curves(
        Sources(spark, source_dir)["application_train"], scores, TARGET
    )


def fold_auc(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    scores: tuple[str, ...] = EXTERNAL_SCORES,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute each score's ROC AUC per fold and its mean, the metric for hyperparameter search."""
    folds_df = with_modulo_folds(
        Sources(spark, source_dir)["application_train"], APPLICANT_ID, n_folds
    )
    per_fold_df = roc.column_auc(folds_df, scores, TARGET, [FOLD]).filter(
        "n_positive + n_negative > 0"
    )
    return per_fold_df.withColumn(
        "mean_auc", avg("auc").over(Window.partitionBy("score_name"))
    )


def segment_auc(
    spark: SparkSession, source_dir: SourceDir, *, score: str = "ext_score_2"
) -> DataFrame:
    """Compute the bad rate and a score's ROC AUC for each level of each categorical column."""
    melted_df = melt_categories(
        Sources(spark, source_dir)["application_train"], keep=[TARGET, score]
    )
    segment_columns = ["column_name", "category"]
    n_scored = expr("n_positive + n_negative")
    n_rows = n_scored + expr("unscored_positive + unscored_negative")
    n_bad = expr("n_positive + unscored_positive")
    return roc.roc_auc(melted_df, score, TARGET, segment_columns).select(
        *segment_columns,
        n_rows.alias("n_rows"),
        n_bad.alias("n_positive"),
        try_divide(n_bad, n_rows).alias("bad_rate"),
        n_scored.alias("n_scored"),
        "auc",
    )
