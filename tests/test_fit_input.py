"""Tests that training data is preprocessed once and reused across fits."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, lit, udf

from loanloom.models import partitions
from loanloom.models.folded import FoldedMatrix
from loanloom.models.learners import ElasticNetLogistic, RandomForest, BoostedTrees
from loanloom.operators.folds import FoldConfig
from tests.support import physical_plan, make_df

STUMP = BoostedTrees(max_depth=1, n_trees=1)
FOREST = RandomForest(max_depth=1, n_trees=2)
LINEAR = ElasticNetLogistic(0.01, 0, max_iterations=2)


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "id AS sk_id_curr",
        "int(id % 2) AS target",
        "double(id % 7) AS x",
        "id / 3 AS y",
    )
    return spark.range(400, numPartitions=1).selectExpr(*columns)


@pytest.fixture(scope="module")
def data(rows):
    return FoldedMatrix.store(rows, FoldConfig())


@pytest.fixture
def built(spark, monkeypatch):
    """Return an accumulator that counts how many feature vectors are built."""
    counter = spark.sparkContext.accumulator(0)
    original_vectors_for = FoldedMatrix.vectors_for

    def counting_vectors_for(data, layout):
        vectors = original_vectors_for(data, layout)
        vector_type = vectors.schema["features"].dataType
        count_udf = udf(
            lambda vector: counter.add(1) or vector, vector_type, useArrow=False
        )
        return vectors.withColumn("features", count_udf("features"))

    monkeypatch.setattr(FoldedMatrix, "vectors_for", counting_vectors_for)
    return counter


def cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_boosted_fits_on_same_fold_reuse_validated_rows(spark, data, built):
    with data.split(1) as split:
        ids_before = cached_rdd_ids(spark)
        for _ in range(2):
            STUMP.fit(split.training)
        cached = spark.sparkContext._jsc.getPersistentRDDs()
        assert any(
            "MUST" in (cached[rdd_id].name() or "")
            for rdd_id in set(cached) - ids_before
        )
    assert built.value == 320


def test_fit_rejects_non_finite_vectors(rows):
    vectors = rows.withColumn("features", array_to_vector(array(lit(math.inf))))
    with pytest.raises(Exception, match="MUST NOT be NaN or Infinity"):
        STUMP.fit(vectors)


def test_single_fit_builds_vectors_once_and_unpersists_them(spark, data, built):
    ids_before = cached_rdd_ids(spark)
    FOREST.fit(data.labelled_vectors(None))
    assert built.value == 400 and cached_rdd_ids(spark) <= ids_before


def test_linear_fits_build_vectors_once_with_or_without_fold(data, built):
    LINEAR.fit(data.labelled_vectors(None))
    with data.split(1) as split:
        for _ in range(2):
            LINEAR.fit(split.training)
    assert built.value == 400 + 320


@pytest.mark.parametrize("keeps_infinities", [True, False])
def test_fold_vectors_match_layout_without_higher_order_functions(
    spark, keeps_infinities
):
    edge_cases = [1.5, None, math.nan, math.inf, -math.inf, -0.0, 1e305]
    records = [
        (
            n,
            n % 2 if n < 28 else None,
            edge_cases[n % 7],
            edge_cases[n % (3 if n < 28 else 7)],
            "ab"[n % 2],
        )
        for n in range(35)
    ]
    matrix = make_df(
        spark, "sk_id_curr bigint, target int, x double, y double, kind string", records
    )
    data = FoldedMatrix.store(matrix, FoldConfig(n_folds=2))
    data = data if keeps_infinities else data.without_infinities()
    actual_df = data.vectors(1).select("sk_id_curr", "features")
    expected_df = matrix.select("sk_id_curr", data.layout(1).dense())
    actual, expected = (
        [v.values for _, v in sorted(df.collect())] for df in (actual_df, expected_df)
    )
    np.testing.assert_array_equal(actual, expected, strict=True)
    assert "lambda" not in physical_plan(actual_df)


def test_all_folds_and_feature_sets_share_one_shuffle(spark, data, monkeypatch):
    monkeypatch.setattr(partitions, "_FEWEST_CELLS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    all_features_df = data.labelled_vectors(1)
    subset_df = data.only({"x"}).labelled_vectors(2)
    assert "Exchange" not in physical_plan(all_features_df) + physical_plan(subset_df)
    monkeypatch.setattr(type(data.rows), "checkpoint", None)
    assert data.only({"y"}).labelled_vectors(3).rdd.getNumPartitions() == 3


def test_fits_run_serially_when_partitions_far_exceed_cores(spark, data, monkeypatch):
    monkeypatch.setattr(partitions, "_MOST_CELLS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert (data.fits_at_once, data.only({"x"}).fits_at_once) == (1, 2)


def test_reassigning_folds_matches_assigning_them_from_source_matrix(rows):
    matrix = rows.selectExpr(
        "sk_id_curr",
        "IF(sk_id_curr < 350, target, NULL) AS target",
        "double('inf') AS endless",
        "nullif(x, 3) AS x",
        "string(sk_id_curr % 3) AS kind",
    )
    stratified = FoldedMatrix.store(matrix, FoldConfig(3, seed=1, stratified=True))
    actual = stratified.without_infinities().refolded(FoldConfig())
    expected = FoldedMatrix.store(
        matrix, FoldConfig(), stratified.identity
    ).without_infinities()
    assert (actual.signature(), actual.fold_sizes) == (
        expected.signature(),
        expected.fold_sizes,
    )
    assert actual.layout(2) == expected.layout(2)
    assert sorted(actual.vectors(2).collect()) == sorted(expected.vectors(2).collect())
