"""Installment payment amount and timeliness features. Each partial payment counts as a row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.features.catalog import Catalog
from loanloom.functions.arithmetic import clipped_difference, ratio
from loanloom.operators.rollup import (
    Statistic,
    rename_statistics,
    aggregate_by_key,
    build_statistics,
)
from loanloom.sources.schemas import APPLICANT_ID, LOAN_ID

# Aggregations over each applicant's payments, keyed by input column.
_COMPACT_AGG_SPEC = {
    "payment_percentage": ["mean", "var"],
    "days_past_due": ["mean", "max"],
    "days_before_due": ["max"],
    "num_instalment_version": ["mean", "nunique"],
    "amt_payment": ["max", "min", "mean", "sum"],
    "amt_instalment": ["max", "mean", "sum"],
}
_FULL_AGG_SPEC = {
    **_COMPACT_AGG_SPEC,
    "days_before_due": ["mean", "max"],
    "num_instalment_version": ["nunique"],
}
_ROW_COUNT = Statistic("install_count", "size")

COMPACT_STATISTICS = rename_statistics(
    [*build_statistics(_COMPACT_AGG_SPEC), _ROW_COUNT],
    payment_percentage_var="payment_percentage_variance",
    num_instalment_version_nunique="num_instalment_version_count",
)


def with_payment_features(
    payments: DataFrame, *, keep_unknown: bool = False, infinite: bool = False
) -> DataFrame:
    """Add the payment ratio and the days past and before due. Defaults match the compact profile."""
    due_day = col("days_instalment")
    payment_day = col("days_entry_payment")
    payment_ratio = ratio(col("amt_payment"), col("amt_instalment"), infinite=infinite)
    return payments.withColumns(
        {
            "payment_percentage": payment_ratio,
            "days_past_due": clipped_difference(
                payment_day, due_day, keep_null=keep_unknown
            ),
            "days_before_due": clipped_difference(
                due_day, payment_day, keep_null=keep_unknown
            ),
        }
    )


def compact(payments: DataFrame) -> DataFrame:
    """Compute 15 statistics per applicant. Unpaid installments count as zero days past due."""
    return aggregate_by_key(
        with_payment_features(payments), APPLICANT_ID, COMPACT_STATISTICS
    )


def full(payments: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute 15 statistics per applicant. Timeliness statistics exclude unpaid installments."""
    statistics = [
        *build_statistics(_FULL_AGG_SPEC, "install_payment", zero_sums=True),
        _ROW_COUNT,
        *catalog.shares("installments_payments"),
    ]
    return aggregate_by_key(
        with_payment_features(payments, keep_unknown=True, infinite=True),
        APPLICANT_ID,
        statistics,
    )


def aggregate_by_contract_type(
    payments: DataFrame, previous_applications: DataFrame
) -> DataFrame:
    """Aggregate delinquency by applicant and contract type, weighting each loan equally.

    Payments are pre-aggregated by loan, so the join processes only one row per loan.
    """
    loan_statistics = [
        Statistic("n_payments", "size"),
        *build_statistics({"days_past_due": ["mean", "max"], "amt_payment": ["sum"]}),
    ]
    contract_type_statistics = [
        Statistic("n_loans", "size"),
        Statistic("n_payments", "sum", "n_payments"),
        Statistic("days_past_due_mean", "mean", "days_past_due_mean"),
        Statistic("days_past_due_max", "max", "days_past_due_max"),
        Statistic("amt_payment_sum", "sum", "amt_payment_sum"),
    ]
    loans_df = aggregate_by_key(
        with_payment_features(payments, keep_unknown=True),
        [APPLICANT_ID, LOAN_ID],
        loan_statistics,
    )
    enriched_df = loans_df.join(
        previous_applications.select(LOAN_ID, "contract_type"), LOAN_ID, "left"
    )
    return aggregate_by_key(
        enriched_df, [APPLICANT_ID, "contract_type"], contract_type_statistics
    )
