"""Logistic regression baseline."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features.application import nullify_placeholders
from loanloom.models.baseline import fit_standardised_coefficients
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import EXTERNAL_SCORES

CORE_COLUMNS = (
    *EXTERNAL_SCORES,
    "days_birth",
    "days_employed",
    "amt_credit",
    "amt_annuity",
    "cnt_children",
    "cnt_enquiries",
    "region_rating",
)


def linear_model_fit(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    columns: tuple[str, ...] = CORE_COLUMNS,
    l1: float = 0.001,
    l2: float = 0.01,
) -> DataFrame:
    """Fit a regularised logistic regression on ``columns`` and return standardised coefficients."""
    train_df = nullify_placeholders(Sources(spark, source_dir)["application_train"])
    return fit_standardised_coefficients(train_df, columns, l1, l2)
