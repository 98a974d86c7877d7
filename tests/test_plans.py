"""Tests for physical plan structure, which determines how the jobs scale."""

import re

import pytest

from loanloom.features import matrix
from loanloom.plans.audits import source_checks
from loanloom.plans.categories import encodings, mixes
from loanloom.plans.evaluation import folds, ranking
from loanloom.plans.ingest import loading
from loanloom.plans.matrices import build
from loanloom.plans.rollups import compact
from loanloom.sources.folder import Sources
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize(
    "job",
    [
        compact.installment_loan_rollup,
        encodings.string_index,
        encodings.one_hot_vectors,
        mixes.bureau_category_shares,
        loading.bureau_csv_load_report,
        loading.csv_type_inference,
        source_checks.history_coverage,
        folds.stratified_kfold_assign,
        folds.fold_fill_values,
        folds.feature_quantile_bins,
        ranking.roc_auc,
        ranking.roc_curve_points,
        ranking.segment_auc,
    ],
)
def test_execution_stays_distributed_and_in_the_jvm(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|EvalPython|InPandas|InArrow", plan
    )


def test_application_features_need_no_shuffle(spark, tiny_dir):
    plan = physical_plan(compact.application_features_compact(spark, tiny_dir))
    assert "Exchange" not in plan
    assert plan.count("Not(EqualTo(code_gender,XNA))") == 2


def test_full_application_block_has_no_higher_order_functions_or_shuffles(
    spark, tiny_dir
):
    sources = Sources(spark, tiny_dir)
    block = matrix.APPLICATION
    df = block.full(sources, matrix.fit_catalog(sources, [block]))
    for plan in (physical_plan(df), physical_plan(df.select("new_doc_ind_kurt"))):
        assert "lambda" not in plan and "Exchange" not in plan


def test_count_prunes_scan_to_grouping_key(spark, tiny_dir):
    plan = physical_plan(compact.credit_card_features_compact(spark, tiny_dir))
    assert "ReadSchema: struct<sk_id_curr:bigint>" in plan


def test_segment_and_share_aggregates_use_one_scan_and_one_shuffle(spark, tiny_dir):
    sources = Sources(spark, tiny_dir)
    block = matrix.PREVIOUS_APPLICATION
    plan = physical_plan(block.full(sources, matrix.fit_catalog(sources, [block])))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "partial_" in plan.partition("Exchange")[2]


def test_matrix_scans_each_table_once_and_joins_reuse_partitioning(spark, tiny_dir):
    blocks = matrix.build_compact_blocks(Sources(spark, tiny_dir))
    plan = physical_plan(matrix.join_blocks(blocks))
    n_block_shuffles = sum(
        physical_plan(df).count("Exchange") for df in blocks.values()
    )
    assert plan.count("FileScan") == 8
    assert plan.count("Exchange") == n_block_shuffles + 1


def test_label_counts_on_unmaterialized_matrix_skip_history_tables(spark, tiny_dir):
    label_counts_df = (
        build.load_full_matrix_rows(spark, tiny_dir).groupBy("target").count()
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", physical_plan(label_counts_df)) == [
        "sk_id_curr:bigint,target:int,code_gender:string",
        "sk_id_curr:bigint,code_gender:string",
    ]
