"""Tests for scoring with tree models stored as tables, for cases the SQL definitions omit."""

import math

import pandas as pd
import pytest
from loanloom.plans.training import scoring
from loanloom.storage.versioned import KeyedTable
from tests.support import (
    Stopped,
    assert_matches_reference,
    copy_tables,
    overwrite_table,
    stop_before_publishing,
    make_df,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def stumps(bare_dir, tmp_path):
    """Write three applicants and return a function that saves a decision stump per feature.

    The right leaf of tree n adds 2**-n to the margin.
    """
    folder = copy_tables(bare_dir, tmp_path / "tables")
    applicants = [
        {"sk_id_curr": 1, "segment": "nan", "amt_annuity": 5.0, "amt_credit": 0.0},
        {"sk_id_curr": 2, "segment": "a b", "amt_annuity": 1.0, "amt_credit": 2.0},
        {"sk_id_curr": 3},
    ]
    overwrite_table(folder, "application_test", applicants)
    overwrite_table(folder, "credit_card_balance", [{"sk_id_curr": 1, "sk_id_prev": 1}])

    def save_model(*features):
        trees = [{"model_id": 7, "round_no": i + 1} for i in range(len(features))]
        root_split = {"node_no": 1, "threshold": 0.5, "missing_left": False}
        splits = [
            {**tree, **root_split, "feature": name}
            for tree, name in zip(trees, features)
        ]
        leaves = [
            {**tree, "node_no": 2 + side, "leaf_value": side / 2 ** tree["round_no"]}
            for tree in trees
            for side in (0, 1)
        ]
        model = {"model_id": 7, "run_id": 1, "preset": "p", "base_margin": 0.0}
        overwrite_table(
            folder, "saved_models", [{**model, "best_round": len(features)}]
        )
        overwrite_table(folder, "saved_splits", splits)
        overwrite_table(folder, "saved_leaves", leaves)
        return folder

    return save_model


def test_unknown_feature_or_run_id_raises(spark, stumps):
    folder = stumps("shoe_size")
    with pytest.raises(ValueError, match="shoe_size"):
        scoring.score_with_saved_model(spark, folder)
    with pytest.raises(ValueError, match="run 2"):
        scoring.score_with_saved_model(spark, folder, run_id=2)


def test_rescoring_resumes_after_crash_and_rewrites_only_rescored_rows(
    spark, tiny_dir, tmp_path
):
    job = scoring.rescore_after_deliveries
    with stop_before_publishing("/scores/commits/2/"), pytest.raises(Stopped):
        job(spark, tiny_dir, tmp_path)
    result_df = job(spark, tiny_dir, tmp_path)
    assert_matches_reference(result_df, tiny_dir, job.__name__)
    (scores_dir,) = tmp_path.glob("rescoring/*/scores")
    rewritten_df = KeyedTable(
        spark, scores_dir, ["sk_id_curr", "preset"]
    ).written_since(1)
    assert 0 < rewritten_df.count() < result_df.count()
    assert collect_sorted_tuples(
        rewritten_df.select(result_df.columns)
    ) == collect_sorted_tuples(result_df.where("rescored"))
