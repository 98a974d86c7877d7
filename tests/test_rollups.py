"""Tests comparing aggregations with pandas and feature blocks with hand-computed examples."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loanloom.features import (
    application,
    bureau,
    credit_card,
    installment,
    previous_application,
)
from loanloom.features.catalog import Catalog
from loanloom.operators.rollup import (
    Segment,
    Statistic,
    aggregate_by_key,
    build_statistics,
)
from loanloom.sources.schemas import APPLICANT_ID
from tests.support import make_source_df, make_df, collect_sorted_tuples, values

INF = math.inf
EMPTY_CATALOG = Catalog([])


def source_df_from_tuples(spark, table_name, columns, rows):
    return make_source_df(
        spark, table_name, (dict(zip(columns.split(), row)) for row in rows)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.none() | st.floats(-1e3, 1e3)), min_size=15
    )
)
def test_statistics_match_pandas(spark, rows):
    functions = ["min", "max", "mean", "sum", "var", "nunique", "count", "size"]
    statistics = build_statistics({"x": functions}, zero_sums=True)
    actual = aggregate_by_key(
        make_df(spark, "k int, x double", rows), "k", statistics
    ).toPandas()
    expected = (
        pd.DataFrame(rows, columns=["k", "x"], dtype=float)
        .groupby("k")
        .x.agg(functions)
    )
    actual = actual.set_index("k").sort_index().astype(float)
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_aggregating_infinities_never_returns_nan(spark):
    df = make_df(spark, "k int, x double", [(1, INF), (1, 2.0), (2, INF), (2, -INF)])
    aggregated_df = aggregate_by_key(
        df, "k", build_statistics({"x": ["mean", "var", "max"]})
    )
    assert collect_sorted_tuples(aggregated_df) == [
        (1, INF, None, INF),
        (2, None, None, INF),
    ]


def test_variance_of_equal_values_is_exactly_zero(spark):
    df = spark.range(0, 7000, numPartitions=11).selectExpr(
        "id % 50 AS k", "id % 50 / 7D AS x"
    )
    assert set(
        values(aggregate_by_key(df, "k", build_statistics({"x": ["var"]})), "x_var")
    ) == {0.0}


def test_segment_sum_is_zero_for_all_nulls_and_null_for_no_rows(spark):
    df = make_df(
        spark, "k int, s string, x int", [(1, "a", None), (1, "b", 5), (2, None, 7)]
    )
    statistics = build_statistics(
        {"x": ["sum"]}, segment=Segment("s", "a"), zero_sums=True
    )
    statistics.append(Statistic("unknown", "share", segment=Segment("s", None)))
    assert collect_sorted_tuples(aggregate_by_key(df, "k", statistics)) == [
        (1, 0, 0.0),
        (2, None, 1.0),
    ]


def test_unknown_statistic_raises():
    with pytest.raises(ValueError, match="median"):
        build_statistics({"x": ["median"]})


@pytest.fixture
def payments(spark):
    columns = (
        "sk_id_curr num_instalment_version days_instalment days_entry_payment "
        "amt_instalment amt_payment"
    )
    rows = [
        (1, 1, -60, -54, 100, 100),
        (1, 1, -30, -34, 100, 50),
        (1, 2, -10, None, 100, None),
        (2, 1, -20, -20, 0, 10),
        (3, 1, -5, None, 80, None),
    ]
    return source_df_from_tuples(spark, "installments_payments", columns, rows)


def test_compact_installments_count_unpaid_rows_as_on_time(payments):
    columns = (
        "payment_percentage_mean days_past_due_mean days_before_due_max amt_payment_sum"
    )
    assert collect_sorted_tuples(
        installment.compact(payments).select(APPLICANT_ID, *columns.split())
    ) == [
        (1, 0.75, 2, 4, 150),
        (2, None, 0, 0, 10),
        (3, None, 0, 0, None),
    ]


def test_full_installments_exclude_unpaid_rows(payments):
    columns = (
        "payment_percentage_mean days_past_due_mean days_before_due_max amt_payment_sum"
    )
    names = [f"install_payment{name}" for name in columns.split()]
    assert collect_sorted_tuples(
        installment.full(payments, EMPTY_CATALOG).select(APPLICANT_ID, *names)
    ) == [
        (1, 0.75, 3, 4, 150),
        (2, INF, 0, 0, 10),
        (3, None, None, None, 0),
    ]


def test_bureau_credits_are_weighted_equally(spark):
    credits_df = source_df_from_tuples(
        spark,
        "bureau",
        "sk_id_curr sk_id_bureau credit_active amt_credit_sum",
        [
            (1, 10, "Active", 100),
            (1, 11, "Closed", None),
            (1, 12, "Active", 300),
            (2, 20, "?", 50),
        ],
    )
    balances_df = source_df_from_tuples(
        spark,
        "bureau_balance",
        "sk_id_bureau months_balance status",
        [(10, 0, "a"), (10, -1, "a"), (10, None, "b"), (11, -5, "b"), (99, 0, "a")],
    )
    catalog = Catalog.learn({"bureau": credits_df, "bureau_balance": balances_df})
    full_df = bureau.full(credits_df, balances_df, catalog).select(
        APPLICANT_ID,
        "bureau_balance_status_a_mean_mean",
        "bureau_balance_months_balance_size_sum",
        "active_amt_credit_sum_sum",
        "closed_amt_credit_sum_sum",
    )
    assert collect_sorted_tuples(full_df) == [
        (1, 1 / 3, 4, 400, 0),
        (2, None, 0, None, None),
    ]
    compact_df = bureau.compact(credits_df, balances_df).select(
        APPLICANT_ID, "months_balance_size_sum"
    )
    assert collect_sorted_tuples(compact_df) == [(1, 3), (2, None)]


def test_days_sentinel_is_preserved_in_id_and_amount_columns(spark):
    df = source_df_from_tuples(
        spark, "previous_application", "sk_id_curr amt_credit", [(365243, 365243)]
    )
    features_df = previous_application.compact(df).select(
        APPLICANT_ID, "amt_credit_max"
    )
    assert collect_sorted_tuples(features_df) == [(365243, 365243)]


def test_credit_card_features_aggregate_new_columns_but_not_ids(spark):
    statements_df = make_source_df(spark, "credit_card_balance", []).withColumn(
        "fees", lit(1.5)
    )
    names = credit_card.full(statements_df, EMPTY_CATALOG).columns
    assert {
        "credit_card_fees_max",
        "credit_card_fees_mean",
        "credit_card_fees_var",
    } < set(names)
    assert [name for name in names if "sk_id" in name] == [APPLICANT_ID]


def test_compact_and_full_profiles_handle_unknown_application_values_differently(spark):
    df = source_df_from_tuples(
        spark,
        "application_test",
        "sk_id_curr code_gender flag_own_car days_employed own_car_age",
        [(1, "M", "y", 0, 2), (2, None, "Y", 365243, 2), (3, "XNA", "Y", -730, 2)],
    )
    columns = (
        APPLICANT_ID,
        "code_gender",
        "flag_own_car",
        "own_car_employed_ratio",
        "new_live_ind_sum",
    )
    assert collect_sorted_tuples(application.compact(df).select(*columns)) == [
        (1, 1, 0, None, None)
    ]
    assert collect_sorted_tuples(
        application.full(df, EMPTY_CATALOG).select(*columns)
    ) == [
        (1, 1, None, INF, 0),
        (2, None, 1, None, 1),
    ]
