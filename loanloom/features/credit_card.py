"""Features from monthly credit card statements."""

from pyspark.sql import DataFrame

from loanloom.features.catalog import Catalog
from loanloom.operators.columns import numeric_columns
from loanloom.operators.rollup import Statistic, aggregate_by_key, build_statistics
from loanloom.sources.schemas import APPLICANT_ID, NON_FEATURE_COLUMNS

_ROW_COUNT = Statistic("credit_card_count", "size")


def build_numeric_statistics(statements: DataFrame) -> list[Statistic]:
    """Build max, mean and variance statistics per numeric feature column, plus the row count."""
    agg_spec = dict.fromkeys(
        numeric_columns(statements, NON_FEATURE_COLUMNS), ["max", "mean", "var"]
    )
    return [*build_statistics(agg_spec, "credit_card_"), _ROW_COUNT]


def compact(statements: DataFrame) -> DataFrame:
    """Count the statements per applicant."""
    return aggregate_by_key(statements, APPLICANT_ID, [_ROW_COUNT])


def full(statements: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the :func:`build_numeric_statistics` aggregates and status shares per applicant."""
    statistics = build_numeric_statistics(statements) + catalog.shares(
        "credit_card_balance"
    )
    return aggregate_by_key(statements, APPLICANT_ID, statistics)
