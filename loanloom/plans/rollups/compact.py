"""Jobs that build the compact profile's feature blocks and finer-grained rollups."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features import bureau, installment, matrix
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, CREDIT_ID


def application_features_compact(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Clean all applications and add ratios and a flag sum; missing flags count as 0."""
    return matrix.APPLICATION.compact(Sources(spark, source_dir))


def bureau_features_compact(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Aggregate each applicant's credits at other lenders into 17 features."""
    return matrix.BUREAU.compact(Sources(spark, source_dir))


def previous_application_features_compact(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Aggregate each applicant's previous loan requests and offers into 20 features."""
    return matrix.PREVIOUS_APPLICATION.compact(Sources(spark, source_dir))


def pos_cash_features_compact(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Aggregate each applicant's arrears on point-of-sale and cash loans into 7 features."""
    return matrix.POS_CASH.compact(Sources(spark, source_dir))


def installment_features_compact(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Aggregate each applicant's payment history; unpaid instalments count as 0 days past due."""
    return matrix.INSTALLMENT.compact(Sources(spark, source_dir))


def credit_card_features_compact(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Count credit card statements per applicant."""
    return matrix.CREDIT_CARD.compact(Sources(spark, source_dir))


def bureau_credit_months(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the count and range of reported months for each bureau credit."""
    sources = Sources(spark, source_dir)
    credits_df = sources["bureau"].select(CREDIT_ID, APPLICANT_ID, "credit_active")
    return bureau.with_monthly_statistics(credits_df, sources["bureau_balance"])


def installment_loan_rollup(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Aggregate payment delays by applicant and contract type, weighting each loan equally."""
    sources = Sources(spark, source_dir)
    payments_df = sources["installments_payments"]
    applications_df = sources["previous_application"]
    return installment.aggregate_by_contract_type(payments_df, applications_df)
