"""Credit bureau features for credits held at other lenders.

Monthly balances are aggregated per credit, then per applicant, so each credit is weighted equally
regardless of how many months it was reported.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from loanloom.features.catalog import Catalog
from loanloom.operators.rollup import (
    Segment,
    Statistic,
    rename_statistics,
    aggregate_by_key,
    build_statistics,
)
from loanloom.sources.schemas import APPLICANT_ID, CREDIT_ID

# Aggregations over each applicant's credits, keyed by input column.
_COMPACT_AGG_SPEC = {
    "days_credit_update": ["mean"],
    "days_credit_enddate": ["mean"],
    "days_credit": ["var", "mean"],
    "months_balance_size": ["mean", "sum"],
    "amt_credit_max_overdue": ["mean"],
    "amt_credit_sum": ["mean", "sum"],
    "amt_credit_sum_debt": ["mean", "sum"],
    "amt_credit_sum_overdue": ["mean"],
    "amt_credit_sum_limit": ["mean", "sum"],
    "credit_day_overdue": ["mean"],
    "amt_annuity": ["max", "mean"],
}
FULL_AGG_SPEC = {
    "days_credit_update": ["mean"],
    "days_credit_enddate": ["mean"],
    "days_credit": ["var", "mean"],
    "months_balance_min": ["min"],
    "months_balance_max": ["max"],
    "months_balance_size": ["mean", "sum"],
    "amt_credit_max_overdue": ["mean"],
    "amt_credit_sum": ["mean", "sum"],
    "amt_credit_sum_debt": ["mean", "sum"],
    "amt_credit_sum_overdue": ["mean"],
    "amt_credit_sum_limit": ["mean", "sum"],
    "credit_day_overdue": ["mean"],
    "cnt_credit_prolong": ["sum"],
    "amt_annuity": ["max", "mean"],
}

# Credit segments aggregated in the full profile, keyed by output column prefix.
SEGMENTS = {
    "bureau_balance_": None,
    "active_": Segment("credit_active", "Active"),
    "closed_": Segment("credit_active", "Closed"),
}

MONTHLY_STATISTICS = (
    Statistic("months_balance_size", "size"),
    Statistic("months_known", "count", "months_balance"),
    *build_statistics({"months_balance": ["min", "max"]}),
)


def with_monthly_statistics(
    credits: DataFrame,
    balances: DataFrame,
    statistics: Iterable[Statistic] = MONTHLY_STATISTICS,
) -> DataFrame:
    """Left join monthly balance aggregates to credits. Credits with no balances get nulls."""
    return credits.join(
        aggregate_by_key(balances, CREDIT_ID, statistics), CREDIT_ID, "left"
    )


def compact(credits: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute 17 statistics per applicant. Balances with a null month are not counted."""
    month_count = Statistic("months_balance_size", "count", "months_balance")
    statistics = rename_statistics(
        build_statistics(_COMPACT_AGG_SPEC),
        amt_annuity_max="bureau_amt_annuity_max",
        amt_annuity_mean="bureau_amt_annuity_mean",
    )
    return aggregate_by_key(
        with_monthly_statistics(credits, balances, [month_count]),
        APPLICANT_ID,
        statistics,
    )


def full(credits: DataFrame, balances: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute 20 statistics for each of :data:`SEGMENTS`, plus category and status shares."""
    status_shares = catalog.shares("bureau_balance")
    statistics = [
        statistic
        for prefix, segment in SEGMENTS.items()
        for statistic in build_statistics(
            FULL_AGG_SPEC, prefix, segment=segment, zero_sums=True
        )
    ]
    statistics += catalog.shares("bureau")
    statistics += [Statistic(share.name, "mean", share.name) for share in status_shares]
    enriched_df = with_monthly_statistics(
        credits, balances, [*MONTHLY_STATISTICS, *status_shares]
    )
    return aggregate_by_key(enriched_df, APPLICANT_ID, statistics)
