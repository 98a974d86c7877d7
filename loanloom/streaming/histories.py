"""Streaming jobs that incrementally update the history roll-ups."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features import bureau, installment, pos_cash
from loanloom.incremental.credit_register import CreditRegister
from loanloom.incremental.running_rollup import RunningRollup
from loanloom.incremental.running_shares import RunningShares
from loanloom.operators.rollup import Statistic, aggregate_by_key, build_statistics
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import measured
from loanloom.storage.versioned import KeyedTable
from loanloom.streaming.runner import FILES_PER_BATCH, run_stream

_BALANCE_MONTHS_SPEC = {
    "months_balance_size": ["sum"],
    "months_balance_min": ["min"],
    "months_balance_max": ["max"],
}


def stream_pos_cash_features(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Stream monthly POS and cash loan balances and update the compact arrears features.

    The batch aggregation runs unchanged on the stream. Its state is a few numbers per applicant.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/pos_cash_stream"
    balances = Sources(spark, source_dir).stream("pos_cash_balance", files_per_batch)
    features = KeyedTable(spark, f"{folder}/features", [APPLICANT_ID])

    def upsert_batch(updates: DataFrame, label: str) -> None:
        if features.has(label):
            # Evaluate an already committed batch anyway, or the streaming state will not advance.
            updates.write.format("noop").mode("append").save()
        features.upsert(updates, label)

    run_stream(pos_cash.compact(balances), folder, upsert_batch, follow, "update")
    return features.read()


def stream_installment_features(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Stream payments and update the compact installment features."""
    folder = f"{resolve_output_folder(spark, output_dir)}/installment_stream"
    payments = Sources(spark, source_dir).stream(
        "installments_payments", files_per_batch
    )
    features = RunningRollup(
        spark, folder, APPLICANT_ID, installment.COMPACT_STATISTICS
    )
    run_stream(
        installment.with_payment_features(payments), folder, features.merge, follow
    )
    return features.read()


def stream_bureau_month_rollup(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Stream monthly bureau reports and update each applicant's credit history length features.

    Reports are aggregated per credit, then joined to ``bureau`` to get the applicant ID. Reports
    with no matching credit are dropped. The credit-to-applicant lookup table is stored once per
    version of ``bureau``, keyed by credit, so that each batch looks up only the credits it needs.
    """
    sources = Sources(spark, source_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/bureau_month_stream"
    lookup = KeyedTable(
        spark, f"{folder}/owners/{sources.identity(['bureau'])}", [CREDIT_ID]
    )
    lookup.upsert(sources["bureau"].select(CREDIT_ID, APPLICANT_ID), "at-start")
    stats = [
        Statistic("n_credits_reported", "nunique", CREDIT_ID),
        *build_statistics(_BALANCE_MONTHS_SPEC),
    ]
    derived = {
        "months_balance_size_mean": "months_balance_size_sum / n_credits_reported"
    }
    features = RunningRollup(spark, folder, APPLICANT_ID, stats, derived)

    def merge_batch(reports: DataFrame, label: str) -> None:
        with measured(
            aggregate_by_key(reports, CREDIT_ID, bureau.MONTHLY_STATISTICS)
        ) as credits:
            features.merge(
                credits.join(lookup.read(only=credits.select(CREDIT_ID)), CREDIT_ID),
                label,
            )

    run_stream(
        sources.stream("bureau_balance", files_per_batch), folder, merge_batch, follow
    )
    return features.read().select(
        APPLICANT_ID,
        "n_credits_reported",
        "months_balance_size_sum",
        "months_balance_size_mean",
        "months_balance_min_min",
        "months_balance_max_max",
    )


def stream_card_status_shares(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Stream credit card statements and update each applicant's status distribution."""
    folder = f"{resolve_output_folder(spark, output_dir)}/card_status_stream"
    statements = Sources(spark, source_dir).stream(
        "credit_card_balance", files_per_batch
    )
    shares = RunningShares(spark, f"{folder}/shares", APPLICANT_ID, "status")
    run_stream(statements.select(APPLICANT_ID, "status"), folder, shares.merge, follow)
    return shares.read()


def stream_bureau_upsert(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Stream raw bureau CSV lines and upsert the latest report for each credit."""
    sources = Sources(spark, source_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/bureau_delivery_stream"
    register = CreditRegister(spark, folder)
    register.start_from(sources["bureau"])
    lines = sources.stream("bureau_csv_lines", files_per_batch)
    run_stream(lines, folder, register.merge, follow)
    return register.read().drop("outcome")
