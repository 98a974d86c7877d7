"""Features from previous applications at this lender.

The days sentinel applies only to loan date columns, which are not aggregated. An amount or id that
happens to equal the sentinel is a valid value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.features.catalog import Catalog
from loanloom.functions.arithmetic import ratio
from loanloom.operators.rollup import (
    Segment,
    rename_statistics,
    aggregate_by_key,
    build_statistics,
)
from loanloom.sources.schemas import APPLICANT_ID

# Aggregations over each applicant's previous applications, keyed by input column.
AGG_SPEC = {
    "credit_app_percent": ["max", "mean"],
    "hour_appr_process_start": ["max", "mean"],
    "rate_down_payment": ["max", "mean"],
    "days_decision": ["max", "mean"],
    "cnt_payment": ["mean", "sum"],
    "amt_annuity": ["max", "mean"],
    "amt_application": ["max", "mean"],
    "amt_credit": ["max", "mean"],
    "amt_down_payment": ["max", "mean"],
    "amt_goods_price": ["max", "mean"],
}

# Application segments aggregated in the full profile, keyed by output column prefix.
SEGMENTS = {
    "prev_app": None,
    "pre_app_approved_": Segment("name_contract_status", "Approved"),
    "pre_app_refused_": Segment("name_contract_status", "Refused"),
}


def _with_granted_ratio(applications: DataFrame, *, infinite: bool) -> DataFrame:
    granted_ratio = ratio(col("amt_credit"), col("amt_application"), infinite=infinite)
    return applications.withColumn("credit_app_percent", granted_ratio)


def compact(applications: DataFrame) -> DataFrame:
    """Compute 20 statistics per applicant.

    The annuity columns come last and are prefixed to distinguish them from the bureau columns.
    """
    statistics = rename_statistics(
        sorted(
            build_statistics(AGG_SPEC),
            key=lambda statistic: statistic.column == "amt_annuity",
        ),
        amt_annuity_max="prev_amt_annuity_max",
        amt_annuity_mean="prev_amt_annuity_mean",
    )
    return aggregate_by_key(
        _with_granted_ratio(applications, infinite=False), APPLICANT_ID, statistics
    )


def full(applications: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute 20 statistics for each of :data:`SEGMENTS`, plus category shares."""
    statistics = [
        statistic
        for prefix, segment in SEGMENTS.items()
        for statistic in build_statistics(
            AGG_SPEC, prefix, segment=segment, zero_sums=True
        )
    ]
    statistics += catalog.shares("previous_application")
    return aggregate_by_key(
        _with_granted_ratio(applications, infinite=True), APPLICANT_ID, statistics
    )
