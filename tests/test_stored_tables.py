"""Tests for versioned tables and the incremental jobs that merge into them."""

import statistics as stats
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from loanloom.features import credit_card
from loanloom.incremental.credit_register import CreditRegister, StoredBureauFeatures
from loanloom.incremental.running_rollup import RunningRollup
from loanloom.operators.rollup import Segment, aggregate_by_key, build_statistics
from loanloom.plans.ingest import merging
from loanloom.sources.folder import Sources
from loanloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from loanloom.storage import files
from loanloom.storage.scratch import brief_scratch_folder, make_scratch_folder
from loanloom.storage.versioned import AppendTable, KeyedTable
from tests.support import (
    Stopped,
    assert_matches_reference,
    assert_same_rows,
    make_source_df,
    stop_before_publishing,
    make_df,
    collect_sorted_tuples,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "k int, x double", rows)


def test_upsert_updates_inserts_and_deletes_rows(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, ["k"])
    table.upsert(pairs((1, 1), (2, 2), (None, 3)))
    table.upsert(
        pairs((None, 4), (5, 5)), deleted_keys=pairs((1, 0), (2, 0)).select("k")
    )
    table.upsert(pairs((2, None)))
    reopened = KeyedTable(spark, tmp_path, ["k"])
    assert collect_sorted_tuples(reopened.read()) == [(2, None), (5, 5), (None, 4)]
    assert collect_sorted_tuples(reopened.read(version=2)) == [(5, 5), (None, 4)]
    assert collect_sorted_tuples(
        reopened.read(only=pairs((1, 0), (5, 0)).select("k"))
    ) == [(5, 5)]
    assert collect_sorted_tuples(reopened.written_since(2)) == [(2, None)]


def test_compaction_preserves_rows(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, ["k"], compact_after=2)
    for batch_id in range(4):
        table.upsert(
            pairs((0, batch_id), (batch_id + 1, batch_id)), f"batch-{batch_id}"
        )
    assert collect_sorted_tuples(table.written_under("batch-2")) == [(0, 2), (3, 2)]
    uncompacted_buckets = [
        bucket
        for part in table.latest.parts
        if not part.tier
        for bucket in part.buckets
    ]
    assert len(uncompacted_buckets) == len(set(uncompacted_buckets))
    assert collect_sorted_tuples(table.read()) == [
        (0, 3),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]


def test_single_key_update_reads_and_compacts_only_its_bucket(spark, tmp_path, pairs):
    def get_buckets(paths):
        return {Path(path).parent.name for path in paths}

    table = KeyedTable(spark, tmp_path, ["k"], compact_after=2)
    update_df = pairs((7, -1))
    table.upsert(pairs(*((key, key) for key in range(200))))
    initial_files = set(tmp_path.glob("data/*/*/*.parquet"))
    table.upsert(update_df)
    scanned_buckets = get_buckets(table.read(only=update_df.select("k")).inputFiles())
    table.upsert(update_df)
    assert len(scanned_buckets) == 1 < len(get_buckets(initial_files))
    assert (
        get_buckets(set(tmp_path.glob("data/*/*/*.parquet")) - initial_files)
        == scanned_buckets
    )
    assert all(part.tier for part in table.latest.parts)
    assert dict(table.read().collect()) == {key: key for key in range(200)} | {7: -1}


def test_append_table_compacts_parts_and_reopens_at_latest_version(
    spark, tmp_path, pairs
):
    for batch_id in range(11):
        table = AppendTable(spark, tmp_path, compact_after=3)
        assert table.version == batch_id
        table.append(pairs((batch_id, 0)), f"batch-{batch_id}")
    assert [part.tier for part in table.latest.parts] == [2, 0, 0]
    assert sorted(row.k for row in table.read().collect()) == list(range(11))
    assert table.has("batch-0") and not table.has("batch-11")


def test_append_is_idempotent_per_label(spark, tmp_path, pairs):
    AppendTable(spark, tmp_path).append(pairs((1, 1)), "monday")
    table = AppendTable(spark, tmp_path)
    table.append(pairs((1, 1)), "monday")
    table.append(pairs((1, 1)), "tuesday")
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(), "../elsewhere")


def test_crash_before_commit_preserves_previous_version(spark, tmp_path, pairs):
    KeyedTable(spark, tmp_path, ["k"]).upsert(pairs((1, 1)))
    with stop_before_publishing("commits"), pytest.raises(Stopped):
        KeyedTable(spark, tmp_path, ["k"]).upsert(pairs((1, 2)), "next")
    table = KeyedTable(spark, tmp_path, ["k"])
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    table.upsert(pairs((1, 3)), "next")
    assert collect_sorted_tuples(table.read()) == [(1, 3)]


def test_detects_concurrent_write_conflict(spark, tmp_path, pairs):
    first_writer = AppendTable(spark, tmp_path)
    second_writer = AppendTable(spark, tmp_path)
    first_writer.append(pairs((1, 1)), "mine")
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.append(pairs((2, 2)), "yours")
    assert collect_sorted_tuples(AppendTable(spark, tmp_path).read()) == [(1, 1)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert make_scratch_folder(spark).startswith(checkpoint_dir)
    assert make_scratch_folder(spark) != make_scratch_folder(spark)


def test_scratch_folder_falls_back_to_warehouse_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": str(tmp_path)}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    assert make_scratch_folder(spark).startswith(str(tmp_path))


def test_temporary_scratch_folder_is_deleted_on_context_exit(spark, pairs):
    with brief_scratch_folder(spark) as scratch_dir:
        pairs((1, 1)).write.parquet(f"{scratch_dir}/rows")
    assert not files.exists(spark, scratch_dir)
    assert files.exists(spark, scratch_dir.rpartition("/")[0])


def test_merge_evaluates_each_batch_once(spark, tmp_path, pairs):
    rows_computed = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda x: rows_computed.add(1) or x, "double", useArrow=False)
    rollup = RunningRollup(
        spark, tmp_path, "k", build_statistics({"x": ["sum", "nunique"]})
    )
    for label in ("first", "second"):
        rollup.merge(
            pairs((1, 1), (1, 2), (2, 2)).withColumn("x", counting_udf("x")), label
        )
    assert rows_computed.value == 6


def test_incremental_rollup_matches_full_aggregation(spark, tmp_path, pairs):
    aggregations = build_statistics(
        {"x": ["min", "max", "mean", "sum", "var", "nunique", "count", "size"]}
    )
    batches = [
        [(1, 1.0), (1, 4.0), (2, None), (3, 0.1), (3, 0.1), (3, 0.1), (4, 0.0)],
        [],
        [(1, 4.0), (1, 9.5), (2, 2.0), (3, 0.1), (4, -0.0), (5, None)],
    ]
    for i, batch in enumerate(batches + batches[:1]):
        RunningRollup(spark, tmp_path, "k", aggregations).merge(
            pairs(*batch), f"batch-{i % 3}"
        )
    merged_df = RunningRollup(spark, tmp_path, "k", aggregations).read()
    assert_same_rows(
        merged_df, aggregate_by_key(pairs(*sum(batches, [])), "k", aggregations)
    )
    assert merged_df.filter("k = 3").first().x_var == 0.0


def test_merged_variance_is_numerically_stable_for_large_values(spark, tmp_path, pairs):
    amounts = [1e9 + i / 4 for i in range(8)]
    rollup = RunningRollup(spark, tmp_path, "k", build_statistics({"x": ["var"]}))
    rollup.merge(pairs(*((1, amount) for amount in amounts[:3])), "old")
    rollup.merge(pairs(*((1, amount) for amount in amounts[3:])), "new")
    assert rollup.read().first().x_var == pytest.approx(stats.variance(amounts))


def test_running_rollup_rejects_segmented_statistics(spark, tmp_path):
    with pytest.raises(ValueError, match="x_max"):
        RunningRollup(
            spark,
            tmp_path,
            "k",
            build_statistics({"x": ["max"]}, segment=Segment("s", "a")),
        )


def make_bureau_df(spark, *rows):
    columns = (CREDIT_ID, APPLICANT_ID, "days_credit_update")
    return make_source_df(spark, "bureau", (dict(zip(columns, row)) for row in rows))


def make_bureau_lines_df(spark, *rows):
    records = (
        {
            "line_id": line_id,
            "file_name": "f",
            "line_text": f"{credit_id},{applicant_id},,,,,,{day}" + "," * 8,
        }
        for line_id, credit_id, applicant_id, day in rows
    )
    return make_source_df(spark, "bureau_csv_lines", records)


def test_merge_keeps_latest_record_regardless_of_arrival_order(spark, tmp_path):
    register = CreditRegister(spark, tmp_path)
    register.start_from(
        make_bureau_df(spark, (1, 100, -5), (2, 100, -5), (3, 100, None))
    )
    register.merge(
        make_bureau_lines_df(
            spark, (11, 1, 100, ""), (12, 2, 200, -5), (13, 4, 100, -9)
        )
    )
    late_rows = [(1, 1, 100, -6), (2, 2, 300, -5), (3, 3, 100, ""), (4, 4, 400, -1)]
    register.merge(make_bureau_lines_df(spark, *late_rows))
    assert collect_sorted_tuples(
        register.read().select(CREDIT_ID, APPLICANT_ID, "line_id", "outcome")
    ) == [
        (1, 100, None, "kept"),
        (2, 200, 12, "updated"),
        (3, 100, 3, "updated"),
        (4, 400, 4, "inserted"),
    ]


def test_refresh_applies_pending_merges_to_old_and_new_credit_owners(spark, tmp_path):
    register = CreditRegister(spark, tmp_path)
    features = StoredBureauFeatures(spark, tmp_path / "features")
    empty_balances_df = make_source_df(spark, "bureau_balance", [])
    register.start_from(
        make_bureau_df(spark, (1, 100, -9), (2, 200, -8), (3, 200, -6), (4, 300, -7))
    )
    features.refresh(register, empty_balances_df)
    register.merge(make_bureau_lines_df(spark, (1, 1, 400, -5), (2, 2, 500, -4)))
    register.merge(make_bureau_lines_df(spark, (3, 1, 500, -2)))
    features.refresh(register, empty_balances_df)
    assert collect_sorted_tuples(
        features.read().select(APPLICANT_ID, "days_credit_update_mean", "refreshed")
    ) == [
        (200, -6, True),
        (300, -7, False),
        (500, -3, True),
    ]


@pytest.mark.parametrize(
    "job",
    [
        merging.bureau_delivery_upsert,
        merging.bureau_features_refresh,
        merging.credit_card_monthly_merge,
    ],
)
def test_merge_job_is_idempotent(spark, tiny_dir, tmp_path, job):
    job(spark, tiny_dir, tmp_path)
    assert_matches_reference(job(spark, tiny_dir, tmp_path), tiny_dir, job.__name__)


def test_late_statements_of_any_month_are_counted_once(spark, tmp_path):
    def write_statements(mode, *rows):
        columns = (APPLICANT_ID, "months_balance", "balance")
        statements_df = make_source_df(
            spark, "credit_card_balance", (dict(zip(columns, r)) for r in rows)
        )
        statements_df.write.mode(mode).parquet(
            f"{tmp_path}/credit_card_balance.parquet"
        )

    def merge_and_compare():
        merged_df = merging.credit_card_monthly_merge(spark, tmp_path, tmp_path / "out")
        statements_df = Sources(spark, tmp_path)["credit_card_balance"]
        expected_df = aggregate_by_key(
            statements_df,
            APPLICANT_ID,
            credit_card.build_numeric_statistics(statements_df),
        )
        assert_same_rows(merged_df.drop("outcome"), expected_df)
        return dict(merged_df.select(APPLICANT_ID, "outcome").collect())

    write_statements("append", (1, -5, 10.0), (1, -1, 20.0), (2, -3, 1.0), (3, -1, 7.0))
    assert merge_and_compare() == {1: "updated", 2: "kept", 3: "inserted"}
    write_statements("append", (1, -1, 25.0), (2, -20, 2.0))
    with stop_before_publishing("commits"), pytest.raises(Stopped):
        merge_and_compare()
    assert (
        merge_and_compare()
        == merge_and_compare()
        == {1: "updated", 2: "updated", 3: "kept"}
    )
    write_statements("overwrite", (1, -5, 10.0), (1, -1, 21.0))
    assert merge_and_compare() == {1: "updated"}
