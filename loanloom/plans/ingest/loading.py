"""Load CSV files and raw delivery lines into typed tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loanloom.concurrency import run_in_parallel
from loanloom.operators.combine import union_with_source
from loanloom.operators.profiling import control_totals
from loanloom.sources import deliveries
from loanloom.sources.csv_files import write_csv
from loanloom.sources.deliveries import BUREAU_LAYOUT
from loanloom.sources.folder import SourceDir, SourceFolder, Sources
from loanloom.sources.schemas import SOURCE_TABLES
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import measured, write_table


def export_sources(spark: SparkSession, source_dir: SourceDir, output_dir: str) -> None:
    """Export the eight source tables to ``<name>.csv`` directories that round-trip losslessly."""
    sources = Sources(spark, source_dir)

    def export_table(table_name: str) -> None:
        write_csv(sources[table_name], f"{output_dir}/{table_name}.csv")

    run_in_parallel(spark, export_table, SOURCE_TABLES)


def load_sources(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    further_columns: bool = False,
) -> DataFrame:
    """Load the eight CSV sources into Parquet tables and return their control totals.

    Any job can then use ``output_dir`` as its source directory to avoid reparsing the CSV files.
    Files with columns not in the schema are rejected unless ``further_columns`` is set.
    """
    source_dir = replace(SourceFolder.of(source_dir), further_columns=further_columns)
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, output_dir)

    def load_table(table_name: str) -> DataFrame:
        return control_totals(
            write_table(sources[table_name], f"{folder}/{table_name}.parquet")
        )

    # Open all files first so that an invalid header fails the job before anything is written.
    table_names = list(sources.tables())
    return union_with_source(
        dict(zip(table_names, run_in_parallel(spark, load_table, table_names))),
        "table_name",
    )


def bureau_csv_ingest(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Parse bureau deliveries into ``accepted`` and quarantine invalid lines in ``rejected``."""
    lines_df = Sources(spark, source_dir)["bureau_csv_lines"]
    folder = resolve_output_folder(spark, output_dir)
    with measured(deliveries.validate_lines(lines_df, BUREAU_LAYOUT)) as validated_df:
        write_table(deliveries.get_rejected_lines(validated_df), f"{folder}/rejected")
        return write_table(
            deliveries.get_accepted_rows(validated_df), f"{folder}/accepted"
        )


def bureau_csv_load_report(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count loaded, skipped and rejected lines per bureau delivery, with rejections by reason."""
    lines_df = Sources(spark, source_dir)["bureau_csv_lines"]
    return deliveries.build_load_report(
        deliveries.validate_lines(lines_df, BUREAU_LAYOUT)
    )


def csv_type_inference(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Report the inferred schema of each bureau delivery."""
    return deliveries.infer_types(
        Sources(spark, source_dir)["bureau_csv_lines"], BUREAU_LAYOUT
    )
