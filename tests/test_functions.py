import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanloom.functions import arithmetic
from loanloom.functions.names import clean_name, deduplicate_names
from loanloom.functions.rowwise import row_sum, with_row_kurtosis
from loanloom.functions.sql_text import (
    array_literal,
    double_literal,
    quote,
    text_literal,
)
from tests.support import make_df, values

INF = math.inf


def evaluate(spark, schema, rows, expression):
    return values(
        make_df(spark, schema, rows).select(expression.alias("result")), "result"
    )


def test_ratio_handles_zero_and_null(spark):
    rows = [
        (6.0, 3.0),
        (1.0, 0.0),
        (-1.0, 0.0),
        (1.0, -0.0),
        (0.0, 0.0),
        (None, 0.0),
        (1.0, None),
    ]

    def compute_ratios(allow_infinite):
        quotient = arithmetic.ratio(col("a"), col("b"), infinite=allow_infinite)
        return evaluate(spark, "a double, b double", rows, quotient)

    assert compute_ratios(True) == [2.0, INF, -INF, INF, None, None, None]
    assert compute_ratios(False) == [2.0] + [None] * 6


def test_smoothed_ratio_does_not_overflow_on_max_int(spark):
    rows = [(4.0, 0), (4.0, -1), (2.0**31, 2**31 - 1)]
    quotient = arithmetic.smoothed_ratio(col("a"), col("b"))
    assert evaluate(spark, "a double, b int", rows, quotient) == [4.0, None, 1.0]


@pytest.mark.parametrize("keep_null, unknown", [(True, None), (False, 0.0)])
def test_clipped_difference(spark, keep_null, unknown):
    rows = [(5.0, 2.0), (2.0, 5.0), (None, 1.0)]
    difference = arithmetic.clipped_difference(col("a"), col("b"), keep_null=keep_null)
    assert evaluate(spark, "a double, b double", rows, difference) == [
        3.0,
        0.0,
        unknown,
    ]


@pytest.mark.parametrize("keep_unknown, other", [(True, None), (False, 0)])
def test_encode_binary_requires_exact_match(spark, keep_unknown, other):
    rows = [("Y",), ("N",), ("y",), ("Y ",), (None,)]
    encoded = arithmetic.encode_binary(col("a"), "Y", "N", keep_unknown=keep_unknown)
    assert evaluate(spark, "a string", rows, encoded) == [1, 0, other, other, other]


@pytest.mark.parametrize(
    "skip_nulls, expected", [(True, [2, 1, 0]), (False, [2, None, None])]
)
def test_row_sum(spark, skip_nulls, expected):
    rows = [(1, 1), (1, None), (None, None)]
    total = row_sum(["a", "b.c"], skip_nulls=skip_nulls)
    assert evaluate(spark, "a int, `b.c` int", rows, total) == expected


def test_rounds_half_away_from_zero_and_preserves_huge_values(spark):
    rows = [(0.125,), (-0.125,), (0.1249,), (1e300,), (INF,), (None,)]
    result = evaluate(
        spark, "a double", rows, arithmetic.round_half_away_from_zero(col("a"), 2)
    )
    assert result == [0.13, -0.13, 0.12, 1e300, INF, None]


def compute_row_kurtosis(spark, rows):
    names = [f"c{i}" for i in range(len(rows[0]))]
    df = make_df(spark, ", ".join(f"{name} int" for name in names), rows)
    return values(with_row_kurtosis(df, "kurtosis", names), "kurtosis")


def test_kurtosis_of_twenty_flags(spark):
    rows = [[1] * count + [0] * (20 - count) for count in range(4)] + [
        [1, 0, 1] + [None] * 17
    ]
    assert compute_row_kurtosis(spark, rows) == pytest.approx(
        [0, 20, 7.037037, 2.775855, None]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.integers(-50, 50)] * 6), min_size=10, max_size=40
    )
)
def test_kurtosis_agrees_with_pandas(spark, rows):
    expected = pd.DataFrame(rows, dtype=float).kurtosis(axis=1)
    np.testing.assert_allclose(
        np.array(compute_row_kurtosis(spark, rows), float), expected, atol=1e-9
    )


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    texts = [
        '"a", [1]',
        "",
        "it's",
        "back\\slash",
        "a\nb",
        "${spark.app.name}",
        "工房",
        None,
    ]
    df = spark.range(1).selectExpr(
        f"array({', '.join(map(text_literal, texts))}) AS {quote('a`b.c')}",
        array_literal(texts, "string"),
        array_literal([0.1, 5e-324, INF], "double"),
        double_literal(1 / 3),
    )
    assert df.columns[0] == "a`b.c"
    assert tuple(df.first()) == (texts, texts, [0.1, 5e-324, INF], 1 / 3)


def test_clean_name_keeps_ascii_word_characters():
    assert clean_name("STATUS_4-NOT SPECIFIED (é) ٣") == "STATUS_4NOTSPECIFIED"


def test_suffix_is_stable_when_new_collision_is_added():
    before = deduplicate_names(["ab", "AB", "c"], ["a b", "A-B", "c"])
    after = deduplicate_names(["ab", "ab", "AB", "c"], ["a.b", "a b", "A-B", "c"])
    assert before == after[1:]
    assert before[2] == "c"


def test_suffixed_name_does_not_collide_with_existing_name():
    suffixed, _ = deduplicate_names(["a", "a"], ["1", "2"])
    names = deduplicate_names(["a", "a", suffixed], ["1", "2", "3"])
    assert len(set(names)) == 3
    assert names[2] == suffixed


@settings(database=None)
@given(st.lists(st.text("aA_ -é", max_size=3), unique=True))
def test_deduplicated_names_are_valid_and_unique(raw_names):
    names = deduplicate_names([clean_name(name) for name in raw_names], raw_names)
    assert len({name.lower() for name in names}) == len(raw_names)
    assert all(name and name == clean_name(name) for name in names)
