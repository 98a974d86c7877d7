"""Replace the days sentinel with null in a source table."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import cleaning
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import (
    APPLICANT_ID,
    LOAN_ID,
    DAYS_SENTINEL,
    SENTINEL_COLUMNS,
)


def sentinel_to_null(
    spark: SparkSession,
    source_dir: SourceDir,
    *,
    columns: tuple[str, ...] = SENTINEL_COLUMNS["previous_application"],
    all_numeric: bool = False,
) -> DataFrame:
    """Replace the days sentinel with null in the loan date columns of previous applications.

    ``all_numeric`` cleans every numeric column instead of just ``columns``. This also nulls valid
    IDs and amounts that happen to equal the sentinel; ``sentinel_audit`` reports how many.
    """
    df = Sources(spark, source_dir)["previous_application"]
    if all_numeric:
        return cleaning.sentinel_to_null(df, DAYS_SENTINEL, count_as="n_replaced")
    dates_df = df.select(LOAN_ID, APPLICANT_ID, *columns)
    return cleaning.sentinel_to_null(
        dates_df, DAYS_SENTINEL, columns, count_as="n_replaced"
    )
