"""Tests comparing folds, ROC metrics and quantiles with brute force on multi-partition data."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from loanloom.operators import quantiles, roc
from loanloom.operators.folds import FoldConfig, with_modulo_folds, with_shuffled_folds
from loanloom.operators.ordering import (
    RANGE_BUCKET,
    with_range_buckets,
    with_running_totals,
)
from loanloom.plans.evaluation import folds, ranking
from loanloom.sources.schemas import DAYS_SENTINEL
from tests.support import (
    pairwise_auc,
    read_pandas,
    make_df,
    collect_sorted_tuples,
    values,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def scored(spark):
    """Return scored rows with skewed groups, nulls and a third of the scores tied at 0.5."""
    rng = Random(3)

    def make_row(row_id):
        label = int(rng.random() < 0.2)
        score = rng.choice([0.5, 0.5, None, -0.0, 0.0, rng.random() + label / 4])
        return row_id, rng.choices(["big", "small", None], [20, 1, 3])[0], label, score

    rows = [
        *map(make_row, range(2000)),
        (2000, "one class", 1, 0.3),
        (2001, "unscored", 0, None),
    ]
    return make_df(spark, "id bigint, g string, y int, s double", rows).repartition(5)


def test_auc_matches_hand_computed_example(spark):
    df = make_df(
        spark, "y int, s double", [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (1, None)]
    )
    assert collect_sorted_tuples(roc.roc_auc(df, "s", "y")) == [(2, 2, 1, 0, 0.875)]


def test_auc_per_group_matches_pairwise_auc(scored):
    rows = scored.collect()
    results = roc.roc_auc(scored, "s", "y", ["g"]).collect()
    assert len(results) == 5
    for result in results:
        labels, scores = zip(*((row.y, row.s) for row in rows if row.g == result.g))
        assert result.auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)


def test_auc_matches_mllib(scored):
    filtered_df = scored.where("s > 0")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="s", labelCol="y", numBins=0
    )
    assert roc.roc_auc(filtered_df, "s", "y").first().auc == pytest.approx(
        evaluator.evaluate(filtered_df)
    )


def test_large_group_is_split_into_balanced_range_buckets(spark):
    df = spark.range(8000).selectExpr("'all' AS g", "1 + id * 1e-12 AS s")
    sizes = values(
        with_range_buckets(df, ["g"], "s").groupBy(RANGE_BUCKET).count(), "count"
    )
    assert len(sizes) == 8
    assert max(sizes) < 1500


def test_running_totals_match_pandas_cumsum(scored):
    totals_pdf = (
        with_running_totals(scored, ["g"], "id", ["y"]).toPandas().sort_values("id")
    )
    grouped_labels = totals_pdf.groupby("g", dropna=False).y
    assert len(totals_pdf) == 2002
    assert (totals_pdf.y_so_far == grouped_labels.cumsum()).all()
    assert (totals_pdf.y_total == grouped_labels.transform("sum")).all()


def test_binned_auc_is_accurate_with_rare_positives_near_tied_scores(spark):
    df = spark.range(200_000).selectExpr(
        "int(id % 2000 = 1) AS y",
        "CASE WHEN id % 2000 = 1 THEN 0.5D + id * 1e-15 WHEN id % 3 = 0 THEN 0.5D "
        "ELSE id / 200000 END AS s",
        "double(NULL) AS empty",
    )
    empty_result, estimate = sorted(
        roc.binned_column_auc(df, ["s", "empty"], "y").collect()
    )
    assert estimate.auc == pytest.approx(
        roc.roc_auc(df, "s", "y").first().auc, abs=0.002
    )
    assert tuple(empty_result) == ("empty", 0, 0, 0, None)


def test_binned_auc_of_external_scores_approximates_pairwise_auc(spark, medium_dir):
    applications_pdf = read_pandas(medium_dir, "application_train")
    estimates = ranking.binned_roc_auc(spark, medium_dir).collect()
    assert len(estimates) == 3
    for row in estimates:
        scores = applications_pdf[row.score_name]
        assert 1 < row.n_bins <= 1000
        assert row.n_positive + row.n_negative == scores.count()
        assert row.auc == pytest.approx(
            pairwise_auc(applications_pdf.target, scores), abs=0.002
        )


def collect_fold_assignments(df, **options):
    folds_df = with_shuffled_folds(df, "id", "y", FoldConfig(**options))
    return dict(folds_df.select("id", "fold").collect())


def test_folds_are_independent_of_key_integer_type(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS y")
    assert collect_fold_assignments(df) == collect_fold_assignments(
        df.selectExpr("int(id) AS id", "y")
    )


def test_remainder_goes_to_first_folds_and_unlabelled_rows_are_skipped(spark):
    df = spark.range(30).selectExpr("id", "IF(id < 11, id % 2, NULL) AS y")
    assignments = collect_fold_assignments(df, n_folds=3)
    assert Counter(assignments.values()) == {1: 4, 2: 4, 3: 3, None: 19}
    assert (
        collect_fold_assignments(df.dropna(), n_folds=3).items() < assignments.items()
    )


def test_folds_depend_on_seed_not_partitioning_or_row_order(scored, configure):
    baseline = collect_fold_assignments(scored, n_folds=5, seed=10)
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_fold_assignments(scored.orderBy("s").coalesce(1), n_folds=5, seed=10)
        == baseline
    )
    reseeded = collect_fold_assignments(scored, n_folds=5, seed=11)
    assert np.mean(
        [baseline[key] == reseeded[key] for key in baseline]
    ) == pytest.approx(0.2, abs=0.05)


def test_modulo_folds_handle_negative_keys(spark):
    assert values(with_modulo_folds(spark.range(-2, 2), "id", 5), "fold") == [
        4,
        5,
        1,
        2,
    ]


def test_fold_jobs_balance_sizes_and_classes(spark, rough_dir):
    n_applicants = len(read_pandas(rough_dir, "application_train"))
    kfold_pdf = folds.kfold_assign(spark, rough_dir).toPandas()
    stratified_pdf = folds.stratified_kfold_assign(spark, rough_dir).toPandas()
    assert (
        kfold_pdf.sk_id_curr.nunique()
        == stratified_pdf.sk_id_curr.nunique()
        == n_applicants
    )
    for pdf in (
        kfold_pdf,
        stratified_pdf,
        *(group for _, group in stratified_pdf.groupby("target")),
    ):
        sizes = pdf.fold.value_counts()
        assert sorted(sizes.index) == [1, 2, 3, 4, 5]
        assert sizes.max() - sizes.min() <= 1


def test_lower_medians_are_exact_beyond_quantile_sketch_accuracy(spark):
    df = spark.range(0, 60_000, numPartitions=7).selectExpr(
        "double(xxhash64(id)) AS spread",
        "IF(id % 3 = 0, NULL, id % 2) AS tied",
        "IF(id < 2, id + 5, NULL) AS pair",
        "double(NULL) AS empty",
    )
    expected = (
        df.drop("empty").toPandas().quantile(0.5, interpolation="lower").to_dict()
    )
    assert quantiles.lower_medians(df, df.columns) == expected


@pytest.mark.parametrize("n_steps", [2, 64, 1500])
def test_quantiles_are_accurate_across_skewed_partitions(spark, n_steps):
    df = spark.range(0, 50_000, numPartitions=2).union(
        spark.range(50_000, 60_000, 1, 9)
    )
    quantiles_df = quantiles.compute_quantiles(df, ["id"], n_steps)
    assert set(values(quantiles_df, "n_values")) == {60_000}
    expected = [60_000 * step / n_steps for step in range(1, n_steps)]
    tolerance = 60_000 * min(0.00075, 0.5 / n_steps)
    assert quantiles.collect_quantiles_by_position(quantiles_df) == {
        0: pytest.approx(expected, abs=tolerance)
    }


def read_numeric_features(folder):
    applications_pdf = read_pandas(folder, "application_train").set_index("sk_id_curr")
    features_pdf = applications_pdf.drop(columns="target").select_dtypes("number")
    return features_pdf.replace({"days_employed": {DAYS_SENTINEL: np.nan}})


@pytest.mark.parametrize("folder", ["medium_dir", "rough_dir"])
def test_bin_edges_are_within_rank_tolerance(spark, folder, request):
    folder = request.getfixturevalue(folder)
    features_pdf = read_numeric_features(folder).dropna(axis="columns", how="all")
    edges_pdf = (
        folds.feature_quantile_bins(spark, folder).toPandas().sort_values("border_no")
    )
    assert len(edges_pdf) == features_pdf.shape[1] * (15 + 31 + 63)
    for (name, max_bins), group in edges_pdf.groupby(["feature", "max_bins"]):
        sorted_values = np.sort(features_pdf[name].dropna())
        rank = len(sorted_values) * group.border_no / max_bins
        tolerance = 0.001 * len(sorted_values) + 1
        assert (group.n_values == len(sorted_values)).all()
        assert (
            group.border.is_monotonic_increasing
            and group.border.isin(sorted_values).all()
        )
        assert (
            sorted_values.searchsorted(group.border, "left") <= rank + tolerance
        ).all()
        assert (
            sorted_values.searchsorted(group.border, "right") >= rank - tolerance
        ).all()


@pytest.mark.parametrize("folder", ["medium_dir", "rough_dir"])
def test_fill_values_are_out_of_fold_medians(spark, folder, request):
    folder = request.getfixturevalue(folder)
    features_pdf = read_numeric_features(folder)
    fill_rows = folds.fold_fill_values(spark, folder).collect()
    assert len(fill_rows) == features_pdf.shape[1] * 5
    for row in fill_rows:
        in_fold = features_pdf.index % 5 + 1 == row.fold
        oof_values = features_pdf[row.feature][~in_fold].dropna()
        assert row.n_values == len(oof_values)
        assert row.n_to_fill == features_pdf[row.feature][in_fold].isna().sum()
        if oof_values.empty:
            assert row.fill_value is None
            continue
        assert row.fill_value in oof_values.values
        max_tail_count = max(
            (oof_values < row.fill_value).sum(), (oof_values > row.fill_value).sum()
        )
        assert max_tail_count <= 0.501 * len(oof_values) + 1


def test_in_fold_values_do_not_leak_into_fill_value(spark):
    def compute_first_fold_fill(in_fold_value):
        df = spark.range(999).selectExpr(
            "int(id % 3 + 1) AS fold", f"IF(id % 3 = 0, {in_fold_value}, id) AS x"
        )
        return (
            quantiles.compute_out_of_fold_medians(df, ["x"], 3)
            .where("fold = 1")
            .first()
            .fill_value
        )

    assert compute_first_fold_fill(-5) == compute_first_fold_fill(5000) == 499
