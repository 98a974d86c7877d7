"""Cross-validation folds, imputation values and feature bins for labelled applicants."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features.application import nullify_placeholders
from loanloom.models.grid_search import GRID_BINS
from loanloom.operators.columns import numeric_columns
from loanloom.operators.folds import (
    N_FOLDS,
    SEARCH_SEED,
    TRAINING_SEED,
    FoldConfig,
    with_modulo_folds,
    with_shuffled_folds,
)
from loanloom.operators.quantiles import compute_out_of_fold_medians, compute_bin_edges
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET


def kfold_assign(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    n_folds: int = N_FOLDS,
    seed: int = TRAINING_SEED
) -> DataFrame:
    """Assign labelled applicants to equal-sized folds, deterministically for a given seed."""
    labels_df = Sources(spark, source_dir)["application_train"].select(
        APPLICANT_ID, TARGET
    )
    return with_shuffled_folds(
        labels_df, APPLICANT_ID, TARGET, FoldConfig(n_folds, seed)
    )


def stratified_kfold_assign(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    n_folds: int = N_FOLDS,
    seed: int = SEARCH_SEED
) -> DataFrame:
    """Assign labelled applicants to equal-sized folds, stratified by the target."""
    labels_df = Sources(spark, source_dir)["application_train"].select(
        APPLICANT_ID, TARGET
    )
    return with_shuffled_folds(
        labels_df, APPLICANT_ID, TARGET, FoldConfig(n_folds, seed, stratified=True)
    )


def fold_fill_values(
    spark: SparkSession, source_dir: SourceDir, *, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute out-of-fold medians for imputing each fold's missing values."""
    train_df = nullify_placeholders(Sources(spark, source_dir)["application_train"])
    folds_df = with_modulo_folds(train_df, APPLICANT_ID, n_folds)
    return compute_out_of_fold_medians(
        folds_df, numeric_columns(train_df, NON_FEATURE_COLUMNS), n_folds
    )


def feature_quantile_bins(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute each application feature's bin edges for every bin count in the search grid."""
    train_df = nullify_placeholders(Sources(spark, source_dir)["application_train"])
    return compute_bin_edges(
        train_df, numeric_columns(train_df, NON_FEATURE_COLUMNS), GRID_BINS
    )
