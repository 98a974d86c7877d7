import math

import pytest

from loanloom.concurrency import run_in_parallel
from loanloom.operators import cleaning, columns, encoding, profiling
from loanloom.operators.combine import left_join_all, union_tables
from loanloom.operators.rollup import Segment
from loanloom.plans.audits.source_checks import approx_column_cardinality
from tests.support import run_reference_query, make_df, collect_sorted_tuples, values

INF = math.inf


@pytest.fixture
def letters(spark):
    return make_df(spark, "c string", [("b",), ("b",), ("a",), ("c",), (None,)])


@pytest.mark.parametrize(
    "keep_null, kept", [(True, ["a", "c", None]), (False, ["a", "c"])]
)
def test_exclude_value(letters, keep_null, kept):
    assert (
        values(cleaning.exclude_value(letters, "c", "b", keep_null=keep_null), "c")
        == kept
    )


def test_sentinel_to_null_applies_to_selected_or_all_numeric_columns(spark):
    df = make_df(
        spark, "id bigint, day double, note string", [(9, 9.0, "9"), (1, None, "x")]
    )
    selected_columns_df = cleaning.sentinel_to_null(df, 9, ["day"], count_as="n")
    all_columns_df = cleaning.sentinel_to_null(df, 9, count_as="n")
    assert collect_sorted_tuples(selected_columns_df) == [
        (1, None, "x", 0),
        (9, None, "9", 1),
    ]
    assert collect_sorted_tuples(all_columns_df) == [
        (1, None, "x", 0),
        (None, None, "9", 2),
    ]


def test_drops_only_columns_with_infinities_in_labelled_rows(spark):
    df = make_df(spark, "y int, a double, b double", [(1, -INF, 1.0), (None, INF, INF)])
    report_df = cleaning.find_infinities(df, "y")
    assert collect_sorted_tuples(report_df) == [("a", 1, 1, True), ("b", 0, 1, False)]
    assert collect_sorted_tuples(cleaning.remove_infinities(df, report_df)) == [
        (1, 1.0),
        (None, None),
    ]


def test_find_infinities_is_empty_without_floating_point_columns(spark):
    assert cleaning.find_infinities(make_df(spark, "y int", [(1,)]), "y").isEmpty()


def test_matches_and_sanitizes_column_names(spark):
    df = spark.range(1).selectExpr("1 AS `flag a`", "2 AS `FLAG-A`", "3 AS flag_doc")
    assert columns.columns_matching(df, "flag", but_not="doc") == ["flag a"]
    first, second, third = columns.sanitize_names(df).columns
    assert (first[:6], second[:6], third) == ("flaga_", "FLAGA_", "flag_doc")


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    labelled_df = make_df(spark, "a int, y int", [(1, 0)])
    unlabelled_df = make_df(spark, "a int", [(2,)])
    assert collect_sorted_tuples(
        union_tables([labelled_df, unlabelled_df, labelled_df])
    ) == [(1, 0), (1, 0), (2, None)]


def test_left_join_all_preserves_rows_and_column_order(spark):
    base_df = make_df(spark, "`a.b` int, k int", [(0, 1), (0, 2)])
    wide_df = make_df(spark, "k int, b int, c int", [(1, 5, 6), (3, 0, 0)])
    narrow_df = make_df(spark, "k int, d int", [(2, 7)])
    joined_df = left_join_all(base_df, [wide_df, narrow_df], "k")
    assert joined_df.columns == ["k", "a.b", "b", "c", "d"]
    assert collect_sorted_tuples(joined_df) == [
        (1, 0, 5, 6, None),
        (2, 0, None, None, 7),
    ]
    with pytest.raises(ValueError, match="'d'"):
        left_join_all(joined_df, [narrow_df], "k")


def test_levels_are_indexed_by_descending_frequency(letters):
    levels = encoding.fit_levels(letters)
    assert levels == {"c": ["b", "a", "c"]}
    indexed_df = letters.selectExpr(f"{encoding.level_index('c', levels['c'])} AS i")
    assert values(indexed_df, "i") == [0, 0, 1, 2, 3]


def test_too_many_levels_raises_instead_of_truncating(letters):
    with pytest.raises(encoding.TooManyLevelsError):
        encoding.fit_levels(letters, max_levels=2)


def test_session_config_overrides_max_levels(letters, configure):
    configure(encoding.MAX_LEVELS_SETTING, "1")
    with pytest.raises(encoding.TooManyLevelsError, match=encoding.MAX_LEVELS_SETTING):
        encoding.fit_levels(letters)


def test_sparse_one_hot_vectors_match_dense_arrays(letters):
    arrays = values(encoding.with_one_hot(letters, {"c": ["b", "a"]}), "c_vec")
    vectors = values(
        encoding.with_one_hot(letters, {"c": ["b", "a"]}, sparse=True), "c_vec"
    )
    assert [list(vector.toArray()) for vector in vectors] == arrays
    assert {len(vector.indices) for vector in vectors} == {0, 1}


def test_one_hot_encodes_null_and_unseen_values_as_zeros(letters):
    vectors = values(encoding.with_one_hot(letters, {"c": ["b", "a"]}), "c_vec")
    assert vectors == [[1, 0], [1, 0], [0, 1], [0, 0], [0, 0]]


def test_indicators_replace_source_column(letters):
    levels = {"c_a": Segment("c", "a"), "c_nan": Segment("c", None)}
    indicators_df = encoding.with_indicators(letters, levels)
    assert indicators_df.columns == ["c_a", "c_nan"]
    assert collect_sorted_tuples(indicators_df) == [
        (0, 0),
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_percent_missing_rounds_exact_halves_to_even(spark):
    df = spark.range(20_000).selectExpr(
        *(
            f"IF(id < {null_count}, NULL, id) AS c{null_count}"
            for null_count in (0, 1, 3, 201)
        )
    )
    assert collect_sorted_tuples(profiling.profile_missing_values(df)) == [
        ("c1", 1, 0.0, 3, 4, 3),
        ("c201", 201, 1.0, 1, 4, 3),
        ("c3", 3, 0.02, 2, 4, 3),
    ]


def test_foreign_key_audit_handles_empty_table(spark):
    empty_df = make_df(spark, "k bigint", [])
    assert collect_sorted_tuples(
        profiling.audit_foreign_key(empty_df, "k", empty_df)
    ) == [(0, 0, 0, 0, 0, None, None)]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def fingerprint_rows(*rows):
        return profiling.compute_fingerprint(make_df(spark, "a int, b int", rows))

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    assert fingerprint_rows((1, None)) != fingerprint_rows((None, 1))
    assert fingerprint_rows((1, 1), (1, 1)) != fingerprint_rows((2, 2), (2, 2))


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir"])
def test_cardinality_estimates_are_within_five_percent(spark, folder, request):
    folder = request.getfixturevalue(folder)
    exact_counts = run_reference_query(folder, "exact_column_cardinality").to_pandas()
    comparison = approx_column_cardinality(spark, folder).toPandas().merge(exact_counts)
    assert len(comparison) == len(exact_counts)
    tolerance = (0.05 * comparison.n_distinct).clip(lower=2)
    assert (
        (comparison.approx_distinct - comparison.n_distinct).abs() <= tolerance
    ).all()
    assert ((comparison.approx_distinct == 0) == (comparison.n_values == 0)).all()


def test_run_in_parallel_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    try:
        results = run_in_parallel(
            spark, lambda item: (item, sc.getLocalProperty("team")), range(20)
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(item, "risk") for item in range(20)]


def test_levels_are_ranked_globally_across_partitions(spark, like_a_cluster):
    categories = (
        [None] * 9
        + [f"level {n}" for n in range(300) for _ in range(n % 4 + 1)]
        + ["", "é"]
    )
    expected_levels = sorted(
        set(categories) - {None}, key=lambda level: (-categories.count(level), level)
    )
    ranked_df = encoding.index_levels(make_df(spark, "c string", zip(categories)))
    assert values(ranked_df.orderBy("category_index"), "category") == [
        *expected_levels,
        None,
    ]
    assert sorted(values(ranked_df, "category_index")) == list(
        range(len(expected_levels) + 1)
    )


@pytest.mark.parametrize("frequent", ["'7'", "'unseen'", "NULL"])
def test_large_vocabulary_join_avoids_partition_skew(
    spark, like_a_cluster, monkeypatch, frequent
):
    vocabulary_df = encoding.index_levels(
        spark.range(500).selectExpr("string(id) AS c")
    )
    skewed_df = spark.range(4000).selectExpr(
        "id", f"IF(id % 4 > 0, {frequent}, string(id)) AS c"
    )
    broadcast_join_df = encoding.apply_string_indexes(skewed_df, vocabulary_df)
    monkeypatch.setattr(encoding, "_MOST_BYTES_TO_BROADCAST", 0)
    shuffle_join_df = encoding.apply_string_indexes(skewed_df, vocabulary_df)
    assert (
        shuffle_join_df.orderBy("id").collect()
        == broadcast_join_df.orderBy("id").collect()
    )
    partition_ids = (
        shuffle_join_df.selectExpr("c_idx", "spark_partition_id() AS task")
        .toPandas()
        .task
    )
    assert partition_ids.value_counts().max() < 2000
