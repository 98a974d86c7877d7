"""Jobs that build the full profile's feature blocks.

Each job writes ``<block>_features`` with one column per category level. The returned DataFrame
omits those columns so that its schema does not depend on the data.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features import bureau, matrix, previous_application
from loanloom.operators.rollup import unpivot_by_prefix
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import write_table


def _write_feature_block(
    block: matrix.FeatureBlock,
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None,
) -> DataFrame:
    sources = Sources(spark, source_dir)
    catalog = matrix.fit_catalog(sources, [block])
    path = f"{resolve_output_folder(spark, output_dir)}/{block.name}_features"
    return write_table(block.full(sources, catalog), path).drop(*catalog.names)


def application_features_full(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Clean all applications and add ratios, flag summaries and category indicators."""
    return _write_feature_block(matrix.APPLICATION, spark, source_dir, output_dir)


def bureau_features_full(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's bureau credits by segment: all, active and closed.

    Returns one row per applicant and ``prefix``; the table is written in wide format.
    """
    wide_df = _write_feature_block(matrix.BUREAU, spark, source_dir, output_dir)
    return unpivot_by_prefix(
        wide_df, APPLICANT_ID, bureau.FULL_AGG_SPEC, bureau.SEGMENTS
    )


def previous_application_features_full(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's previous applications by segment: all, approved and refused.

    Returns one row per applicant and ``prefix``; the table is written in wide format.
    """
    wide_df = _write_feature_block(
        matrix.PREVIOUS_APPLICATION, spark, source_dir, output_dir
    )
    return unpivot_by_prefix(
        wide_df,
        APPLICANT_ID,
        previous_application.AGG_SPEC,
        previous_application.SEGMENTS,
    )


def pos_cash_features_full(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's arrears and statuses on point-of-sale and cash loans."""
    return _write_feature_block(matrix.POS_CASH, spark, source_dir, output_dir)


def installment_features_full(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's payment history; unpaid instalments have no days-past-due value."""
    return _write_feature_block(matrix.INSTALLMENT, spark, source_dir, output_dir)


def credit_card_features_full(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all numeric columns and statuses of each applicant's credit card statements."""
    return _write_feature_block(matrix.CREDIT_CARD, spark, source_dir, output_dir)
