"""Category distributions per applicant, with one row per observed level, including null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.operators.columns import melt_categories
from loanloom.operators.combine import union_with_source
from loanloom.operators.shares import compute_category_shares
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, CREDIT_ID


def _applicant_category_shares(
    melted_df: DataFrame, weight: str | None = None
) -> DataFrame:
    return compute_category_shares(
        melted_df, [APPLICANT_ID, "column_name"], "category", weight
    ).drop("n_rows")


def bureau_category_shares(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute each applicant's share of bureau credits by state, currency, type and monthly status.

    Each credit has a weight of 1 per column. For monthly status, that weight is split in
    proportion to the number of months in each status.
    """
    sources = Sources(spark, source_dir)
    credits_df = sources["bureau"]
    balances_df = sources["bureau_balance"]
    category_weights_df = melt_categories(credits_df, keep=[APPLICANT_ID]).withColumn(
        "share", lit(1.0)
    )
    status_weights_df = (
        compute_category_shares(balances_df, [CREDIT_ID], "status")
        .join(credits_df.select(CREDIT_ID, APPLICANT_ID), CREDIT_ID)
        .selectExpr(
            APPLICANT_ID, "'status' AS column_name", "status AS category", "share"
        )
    )
    return _applicant_category_shares(
        category_weights_df.unionByName(status_weights_df), weight="share"
    )


def previous_application_category_shares(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Compute each applicant's share of previous applications by categorical column and level."""
    applications_df = Sources(spark, source_dir)["previous_application"]
    return _applicant_category_shares(
        melt_categories(applications_df, keep=[APPLICANT_ID])
    )


def monthly_status_shares(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute each applicant's share of monthly loan and credit card records by status."""
    tables = Sources(spark, source_dir).tables(
        ["pos_cash_balance", "credit_card_balance"]
    )
    status_dfs = {
        name: df.select(APPLICANT_ID, "status") for name, df in tables.items()
    }
    return compute_category_shares(
        union_with_source(status_dfs, "table_name"),
        ["table_name", APPLICANT_ID],
        "status",
    )
