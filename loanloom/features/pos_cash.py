"""Delinquency features from monthly point-of-sale (POS) and cash loan balances."""

from pyspark.sql import DataFrame

from loanloom.features.catalog import Catalog
from loanloom.operators.rollup import Statistic, aggregate_by_key, build_statistics
from loanloom.sources.schemas import APPLICANT_ID

# Aggregations over each applicant's monthly loan balances, keyed by input column.
_COMPACT_AGG_SPEC = {
    "months_balance": ["mean", "max"],
    "sk_dpd": ["mean", "max"],
    "sk_dpd_def": ["mean", "max"],
}
_FULL_AGG_SPEC = {**_COMPACT_AGG_SPEC, "months_balance": ["mean", "max", "size"]}
_ROW_COUNT = Statistic("pos_count", "size")


def compact(months: DataFrame) -> DataFrame:
    """Compute seven statistics per applicant. ``months`` may be a streaming DataFrame."""
    return aggregate_by_key(
        months, APPLICANT_ID, [*build_statistics(_COMPACT_AGG_SPEC), _ROW_COUNT]
    )


def full(months: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute eight statistics per applicant, plus the share of months in each status."""
    statistics = [
        *build_statistics(_FULL_AGG_SPEC, "pop_cash"),
        _ROW_COUNT,
        *catalog.shares("pos_cash_balance"),
    ]
    return aggregate_by_key(months, APPLICANT_ID, statistics)
