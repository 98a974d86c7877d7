"""Tests for preprocessing, boosting and scoring on a small synthetic matrix with a known signal."""

import math
from contextlib import contextmanager
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg
from loanloom.models.folded import FoldedMatrix
from loanloom.models.layout import GAP, NUMBER, Layout
from loanloom.models.learners import (
    Learner,
    ElasticNetLogistic,
    RandomForest,
    BoostedTrees,
    with_probability,
)
from loanloom.models.preparation import Preparation
from loanloom.operators.encoding import sparse_vector
from loanloom.operators.folds import FoldConfig
from loanloom.operators.quantiles import lower_medians
from tests.support import pairwise_auc, make_df, values


@pytest.fixture(scope="module")
def planted(spark):
    rng = Random(5)

    def make_row(row_id):
        label = int(rng.random() < 0.3)
        signal = None if row_id % 11 == 0 else rng.gauss(2 * label, 1)
        ratio = math.inf if row_id % 50 == 0 else rng.random()
        late = -math.inf if row_id == 640 else rng.random()
        kind = "new" if row_id == 641 else rng.choice(["a", "b", None])
        return row_id, label if row_id < 600 else None, signal, ratio, late, kind, None

    schema = (
        "sk_id_curr bigint, target int, signal double, ratio double, late double, "
        "kind string, empty double"
    )
    return make_df(spark, schema, map(make_row, range(650)))


@pytest.fixture(scope="module")
def data(planted):
    return FoldedMatrix.store(planted, FoldConfig(n_folds=3))


@pytest.fixture
def split(data):
    with data.split(1) as first_split:
        yield first_split


def first_fold_auc(learner, data):
    with data.split(1) as first_split:
        return learner.held_out_auc(first_split)


def find_slot_index(layout, column, kind=NUMBER):
    return [(slot.column, slot.kind) for slot in layout.slots].index((column, kind))


def compute_model_auc(model, vectors_df):
    scored_df = with_probability(model, vectors_df).select("target", "probability")
    return pairwise_auc(*zip(*scored_df.collect()))


def test_reloaded_preparation_imputes_and_flags_missing_values(spark, tmp_path):
    schema = "sk_id_curr bigint, x double, kind string, empty int"
    training_rows = [(1, 1.0, "b", None), (2, 9.0, "a", None), (3, None, "b", None)]
    Preparation.learn(make_df(spark, schema, training_rows), lower_medians).save(
        spark, f"{tmp_path}/p"
    )
    preparation = Preparation.load(spark, f"{tmp_path}/p")
    new_df = make_df(
        spark,
        schema,
        [(4, None, "a", 7), (5, 2.0, "unseen", 7), (6, math.inf, None, 7)],
    )
    prepared_df = new_df.select(preparation.values(), preparation.missing())
    assert preparation.names == ["kind", "x"]
    assert [tuple(row) for row in prepared_df.collect()] == [
        ([1, 1], [0, 1]),
        ([2, 2], [0, 0]),
        ([2, 1], [1, 0]),
    ]


def test_fold_splits_labelled_rows_into_training_and_held_out(split):
    training_ids = set(values(split.training, "sk_id_curr"))
    held_out_ids = set(values(split.held_out, "sk_id_curr"))
    assert (len(training_ids), len(held_out_ids), training_ids | held_out_ids) == (
        400,
        200,
        set(range(600)),
    )


def test_missing_values_are_imputed_from_training_folds_only(planted, data, split):
    training_df = planted.join(split.training.select("sk_id_curr"), "sk_id_curr")
    (mean,) = training_df.select(avg("signal")).first()
    imputed = values(split.held_out.filter("sk_id_curr % 11 = 0"), "features")
    value_idx, flag_idx = (
        find_slot_index(data.layout(1), "signal", kind) for kind in (NUMBER, GAP)
    )
    assert imputed and all(
        (vec[value_idx], vec[flag_idx]) == (pytest.approx(mean), 1) for vec in imputed
    )


def test_one_hot_encoding_lets_one_split_isolate_a_middle_category(spark):
    kinds = ["a"] * 300 + ["b"] * 200 + ["c"] * 100
    rows = [(row_id, int(kind == "b"), kind) for row_id, kind in enumerate(kinds)]
    matrix_df = make_df(
        spark, "sk_id_curr bigint, target int, kind string", [*rows, (600, 0, "once")]
    )
    data = FoldedMatrix.store(matrix_df, FoldConfig(n_folds=2))
    assert first_fold_auc(BoostedTrees(max_depth=1, n_trees=1), data) == 1
    assert sorted(len(data.layout(fold).slots) for fold in data.folds) == [3, 4]


@pytest.mark.parametrize(
    "learner", [BoostedTrees(max_depth=2, n_trees=1), ElasticNetLogistic(0.01, 0)]
)
def test_sparse_vectors_match_dense_and_support_training(planted, learner):
    layout = Layout.learn(planted.dropna(subset="target"), fill_with_means=False)
    sparse_col = sparse_vector(len(layout.slots), *layout.sparse())
    df = planted.select(
        "target", sparse_col.alias("features"), layout.dense().alias("dense")
    )
    assert all(row.features == row.dense for row in df.collect())
    assert compute_model_auc(learner.fit(df.dropna()), df) > 0.8


def test_infinities_are_kept_as_extremes_or_dropped_and_imputed(data):
    def get_late_value(folded_matrix):
        (vector,) = values(
            folded_matrix.vectors(1).filter("sk_id_curr = 640"), "features"
        )
        return vector[find_slot_index(folded_matrix.layout(1), "late")]

    finite_data = data.without_infinities()
    assert set(data.names) - set(finite_data.names) == {"ratio"}
    assert get_late_value(data) < -1e100
    assert 0 < get_late_value(finite_data) < 1


def test_too_few_rows_for_fold_count_raises(planted):
    with pytest.raises(ValueError, match="too few"):
        FoldedMatrix.store(planted.filter("sk_id_curr < 2"), FoldConfig())


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTrees(max_depth=2, n_trees=3),
        RandomForest(max_depth=3),
        ElasticNetLogistic(0.01, 0),
    ],
)
def test_held_out_auc_distinguishes_signal_from_noise(data, learner):
    finite_data = data.without_infinities()
    assert first_fold_auc(learner, finite_data) > 0.8
    assert first_fold_auc(learner, finite_data.only({"late", "kind"})) == pytest.approx(
        0.5, abs=0.12
    )


def test_strong_l1_regularization_yields_constant_model(data):
    assert (
        first_fold_auc(ElasticNetLogistic(l1=1.0, l2=0.0), data.without_infinities())
        == 0.5
    )


@pytest.fixture
def fold_events(monkeypatch):
    """Record ``fold`` on cache and ``-fold`` on release, running stubbed fits sequentially."""
    events, original_split = [], FoldedMatrix.split

    @contextmanager
    def split_spy(data, fold):
        events.append(fold)
        try:
            with original_split(data, fold) as fold_split:
                yield fold_split
        finally:
            events.append(-fold)

    monkeypatch.setattr(FoldedMatrix, "split", split_spy)
    monkeypatch.setattr(FoldedMatrix, "fits_at_once", 1)
    monkeypatch.setattr(Learner, "held_out_auc", lambda learner, split: 0.6)
    return events
