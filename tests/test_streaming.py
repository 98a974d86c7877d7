"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.incremental.credit_register import CreditRegister
from loanloom.sources.deliveries import REJECTION_REASONS
from loanloom.storage.versioned import KeyedTable
from loanloom.streaming import applications, histories
from tests.support import (
    assert_matches_reference,
    run_reference_query,
    make_source_df,
    stop_before_publishing,
    collect_sorted_tuples,
    values,
)

# Matches the table each job commits last, so a crash there leaves the most partially applied work.
LAST_COMMIT_PATTERN = r"/(features|shares|credits|rows)/commits/.*batch-1"


def run_with_crash_and_restart(
    spark, job, source_table: str, source_dir: str, work_dir: Path
):
    """Process one file, add the rest, crash in the second micro-batch, then restart and finish."""
    input_dir = work_dir / "inbox"
    output_dir = work_dir / "output"

    def ignore_late_files(parent, names):
        return sorted(names)[:-1] if Path(parent).stem == source_table else []

    shutil.copytree(source_dir, input_dir, ignore=ignore_late_files)
    job(spark, input_dir, output_dir, files_per_batch=1)
    for late_file in sorted(Path(source_dir, f"{source_table}.parquet").iterdir())[:-1]:
        shutil.copy(late_file, input_dir / f"{source_table}.parquet")
    with stop_before_publishing(LAST_COMMIT_PATTERN), pytest.raises(
        StreamingQueryException
    ):
        job(spark, input_dir, output_dir, files_per_batch=1)
    return job(spark, input_dir, output_dir, files_per_batch=1)


@pytest.mark.parametrize(
    "job, streamed, definition",
    [
        (
            histories.stream_pos_cash_features,
            "pos_cash_balance",
            "pos_cash_features_compact",
        ),
        (
            histories.stream_installment_features,
            "installments_payments",
            "installment_features_compact",
        ),
        (histories.stream_bureau_month_rollup, "bureau_balance", None),
        (histories.stream_card_status_shares, "credit_card_balance", None),
        (applications.stream_application_features, "application_test", None),
    ],
)
def test_rows_are_processed_exactly_once(
    spark, rough_dir, tmp_path, job, streamed, definition
):
    result_df = run_with_crash_and_restart(spark, job, streamed, rough_dir, tmp_path)
    assert_matches_reference(result_df, rough_dir, definition or job.__name__)


def test_delivery_lines_are_merged_and_quarantined_once(spark, rough_dir, tmp_path):
    job = histories.stream_bureau_upsert
    result_df = run_with_crash_and_restart(
        spark, job, "bureau_csv_lines", rough_dir, tmp_path
    )
    assert_matches_reference(result_df, rough_dir, job.__name__)
    classified_lines = run_reference_query(
        rough_dir, "judged_delivery_lines"
    ).to_pylist()
    rejected_ids = sorted(
        line["line_id"]
        for line in classified_lines
        if line["outcome"] in REJECTION_REASONS
    )
    register = CreditRegister(spark, tmp_path / "output" / "bureau_delivery_stream")
    assert sorted(values(register.quarantine.read(), "line_id")) == rejected_ids


def test_streaming_scores_match_batch_scores(spark, rough_dir, tmp_path):
    job = applications.stream_application_scoring
    scores = run_with_crash_and_restart(
        spark, job, "application_test", rough_dir, tmp_path
    ).toPandas()
    expected_ids = run_reference_query(rough_dir, "stream_application_features")[
        "sk_id_curr"
    ]
    assert sorted(scores.sk_id_curr) == sorted(expected_ids.to_pylist())
    assert scores.probability.between(0, 1).all()
    assert (scores.probability == scores.batch_probability).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()


def test_new_status_rewrites_only_affected_applicant(spark, tmp_path):
    def append_and_run_stream(*rows):
        records = [
            {"sk_id_curr": applicant_id, "status": status}
            for applicant_id, status in rows
        ]
        statements_df = make_source_df(spark, "credit_card_balance", records)
        statements_df.write.mode("append").parquet(
            str(tmp_path / "credit_card_balance")
        )
        return histories.stream_card_status_shares(spark, tmp_path, tmp_path / "output")

    append_and_run_stream((1, "Running"), (2, None))
    shares_df = append_and_run_stream((1, "Frozen"))
    assert collect_sorted_tuples(shares_df) == [
        (1, "Frozen", 1, 0.5),
        (1, "Running", 1, 0.5),
        (2, None, 1, 1.0),
    ]
    table = KeyedTable(
        spark, tmp_path / "output/card_status_stream/shares", ["sk_id_curr"]
    )
    assert values(table.written_since(1), "sk_id_curr") == [1, 1]


def test_follow_mode_ingests_file_with_old_modification_time(
    spark, rough_dir, tmp_path
):
    input_dir = tmp_path / "credit_card_balance"
    output_dir = tmp_path / "output"
    *initial_files, late_file = sorted(
        Path(rough_dir, "credit_card_balance.parquet").iterdir()
    )
    input_dir.mkdir()
    for path in initial_files:
        shutil.copy(path, input_dir)
    staged_file = Path(shutil.copy(late_file, tmp_path))
    os.utime(staged_file, (1e9, 1e9))

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not list(output_dir.glob(f"*/checkpoint/commits/{batch_id}")):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = histories.stream_card_status_shares
        job_future = pool.submit(job, spark, tmp_path, output_dir, follow=True)
        try:
            wait_for_batch(0)
            staged_file.rename(input_dir / staged_file.name)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_reference(job_future.result(), rough_dir, job.__name__)
