"""Incremental merge jobs. Rerunning with the same ``output_dir`` resumes from the stored state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.features import credit_card
from loanloom.incremental.arrivals import register_new_files
from loanloom.incremental.credit_register import CreditRegister, StoredBureauFeatures
from loanloom.incremental.running_rollup import RunningRollup
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID
from loanloom.storage.scratch import resolve_output_folder


def bureau_delivery_upsert(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert bureau deliveries into a stored copy of the credits, keeping the latest record."""
    sources = Sources(spark, source_dir)
    register = CreditRegister(spark, resolve_output_folder(spark, output_dir))
    register.start_from(sources["bureau"])
    register.merge(sources["bureau_csv_lines"])
    return register.read()


def bureau_features_refresh(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert bureau deliveries and recompute the stored features of affected applicants."""
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, output_dir)
    register = CreditRegister(spark, folder)
    features = StoredBureauFeatures(spark, f"{folder}/refreshed_bureau_features")
    register.start_from(sources["bureau"])
    features.refresh(register, sources["bureau_balance"])
    register.merge(sources["bureau_csv_lines"])
    features.refresh(register, sources["bureau_balance"])
    return features.read()


def credit_card_monthly_merge(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    new_month: int = -1,
) -> DataFrame:
    """Merge statements from ``new_month`` onward into the stored credit card features.

    Older statements are read once, during the initial load. Later runs merge only newly added
    files, regardless of the months they cover, so nothing is double-counted and late-arriving
    statements are included. If a merged file was modified or deleted, the table is fully rebuilt.
    """
    sources = Sources(spark, source_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/card_rollup"
    folder, (initial_df, *incremental_dfs) = register_new_files(
        sources, "credit_card_balance", folder
    )
    rollup = RunningRollup(
        spark, folder, APPLICANT_ID, credit_card.build_numeric_statistics(initial_df)
    )
    month = col("months_balance")
    rollup.merge(initial_df.filter((month < new_month) | month.isNull()), "history")
    for batch_number, batch_df in enumerate(
        [initial_df.filter(month >= new_month), *incremental_dfs], start=1
    ):
        rollup.merge(batch_df, f"delivery-{batch_number}")
    return rollup.read(with_outcome=True)
