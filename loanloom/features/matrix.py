"""Build the feature matrix: one row per applicant, from the application and five history blocks.

Each history is aggregated per applicant before it is joined. The joins are therefore one-to-one
regardless of history length, and they reuse the partitioning produced by the aggregations.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanloom.concurrency import run_in_parallel
from loanloom.features import (
    application,
    bureau,
    credit_card,
    installment,
    pos_cash,
    previous_application,
)
from loanloom.features.catalog import Catalog
from loanloom.operators.columns import (
    numeric_columns,
    pack_columns,
    sanitize_names,
    string_columns,
)
from loanloom.operators.combine import left_join_all
from loanloom.settings import unless_configured
from loanloom.sources.folder import Sources
from loanloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    HISTORY_TABLES,
    NON_FEATURE_COLUMNS,
    TARGET,
)
from loanloom.storage import files

_LABEL_PARTITIONS = ("side=labelled", "side=unlabelled")


class FullMatrix(NamedTuple):
    """The flat full-profile matrix, its category catalog, and its source file fingerprint."""

    rows: DataFrame
    catalog: Catalog
    identity: str


@dataclass(frozen=True)
class FeatureBlock:
    """A feature group with its input tables and a builder for each profile."""

    name: str
    inputs: Sequence[str]
    from_compact_rules: Callable[..., DataFrame]
    from_full_rules: Callable[..., DataFrame]

    def compact(self, sources: Sources) -> DataFrame:
        return self.from_compact_rules(*self._read(sources))

    def full(self, sources: Sources, catalog: Catalog) -> DataFrame:
        return sanitize_names(self.from_full_rules(*self._read(sources), catalog))

    def category_sources(self, sources: Sources) -> dict[str, DataFrame]:
        """Return the tables whose category levels this block encodes in the full profile."""
        return sources.tables(self.inputs)

    def _read(self, sources: Sources) -> Iterable[DataFrame]:
        return sources.tables(self.inputs).values()


class _ApplicationBlock(FeatureBlock):
    """A feature block whose builders take the union of labelled and unlabelled applications."""

    def category_sources(self, sources: Sources) -> dict[str, DataFrame]:
        return {self.name: application.select_category_source(*self._read(sources))}

    def _read(self, sources: Sources) -> Iterable[DataFrame]:
        return [application.read_all_applications(sources)]


APPLICATION = _ApplicationBlock(
    "application", APPLICATION_TABLES, application.compact, application.full
)
BUREAU = FeatureBlock(
    "bureau", ["bureau", "bureau_balance"], bureau.compact, bureau.full
)
PREVIOUS_APPLICATION = FeatureBlock(
    "previous_application",
    ["previous_application"],
    previous_application.compact,
    previous_application.full,
)
POS_CASH = FeatureBlock(
    "pos_cash", ["pos_cash_balance"], pos_cash.compact, pos_cash.full
)
INSTALLMENT = FeatureBlock(
    "installment", ["installments_payments"], installment.compact, installment.full
)
CREDIT_CARD = FeatureBlock(
    "credit_card", ["credit_card_balance"], credit_card.compact, credit_card.full
)

HISTORY_BLOCKS = (BUREAU, PREVIOUS_APPLICATION, POS_CASH, INSTALLMENT, CREDIT_CARD)
BLOCKS = (APPLICATION, *HISTORY_BLOCKS)


def fit_catalog(sources: Sources, blocks: Iterable[FeatureBlock] = BLOCKS) -> Catalog:
    block_tables = run_in_parallel(
        sources.spark, lambda block: block.category_sources(sources), blocks
    )
    return Catalog.learn(
        {name: df for tables in block_tables for name, df in tables.items()}
    )


def build_compact_blocks(
    sources: Sources, blocks: Sequence[FeatureBlock] = BLOCKS
) -> dict[str, DataFrame]:
    block_dfs = run_in_parallel(
        sources.spark, lambda block: block.compact(sources), blocks
    )
    return {block.name: df for block, df in zip(blocks, block_dfs)}


def build_compact_blocks_for_table(
    sources: Sources, application_table: str
) -> dict[str, DataFrame]:
    """Build the compact blocks for one of the two application tables; the other need not exist."""
    applications = application.compact(sources[application_table])
    return {
        APPLICATION.name: applications,
        **build_compact_blocks(sources, HISTORY_BLOCKS),
    }


def build_full_blocks(
    sources: Sources, catalog: Catalog, blocks: Sequence[FeatureBlock] = BLOCKS
) -> dict[str, DataFrame]:
    block_dfs = run_in_parallel(
        sources.spark, lambda block: block.full(sources, catalog), blocks
    )
    return {block.name: df for block, df in zip(blocks, block_dfs)}


def build_full_blocks_for_table(
    sources: Sources, catalog: Catalog, application_table: str
) -> dict[str, DataFrame]:
    """Build the full blocks for one of the two application tables; the other need not exist."""
    applications = sanitize_names(application.full(sources[application_table], catalog))
    return {
        APPLICATION.name: applications,
        **build_full_blocks(sources, catalog, HISTORY_BLOCKS),
    }


def get_category_sources_for_table(
    sources: Sources, application_table: str
) -> dict[str, DataFrame]:
    """Return the tables whose category levels :func:`build_full_blocks_for_table` encodes."""
    applications = application.select_category_source(sources[application_table])
    return {APPLICATION.name: applications, **sources.tables(HISTORY_TABLES)}


def join_blocks(blocks: Mapping[str, DataFrame]) -> DataFrame:
    """Join the blocks into a flat matrix, with nulls where an applicant has no matching history."""
    history_dfs = (df for name, df in blocks.items() if name != APPLICATION.name)
    # Large joins need this shuffle anyway. When the aggregates are broadcast, it prevents the narrow
    # application table's file count from limiting parallelism while building the wide rows.
    return left_join_all(
        blocks[APPLICATION.name].repartition(APPLICANT_ID), history_dfs, APPLICANT_ID
    )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the columns usable as model features, sorted by code point."""
    return sorted(set(df.columns) - set(NON_FEATURE_COLUMNS))


def pack_by_block(
    matrix: DataFrame, blocks: Mapping[str, DataFrame], without: Collection[str] = ()
) -> DataFrame:
    """Pack each block's numeric features into one array column, ordered by column name."""
    excluded_columns = {*NON_FEATURE_COLUMNS, *without}
    feature_arrays = [
        pack_columns(sorted(numeric_columns(df, excluded_columns))).alias(
            f"{name}_features"
        )
        for name, df in blocks.items()
    ]
    passthrough_columns = [
        name for name in (APPLICANT_ID, TARGET) if name in matrix.columns
    ]
    return matrix.select(*passthrough_columns, *string_columns(matrix), *feature_arrays)


def write_matrix(matrix: DataFrame, path: str) -> DataFrame:
    """Write the matrix to Parquet and return a DataFrame backed by the written files.

    A single pass writes two partitions with the same schema: ``side=labelled`` and
    ``side=unlabelled``.
    """
    spark = matrix.sparkSession
    partition_expr = expr(f"IF({TARGET} IS NULL, 'unlabelled', 'labelled')")
    # Concurrent writers let Spark skip sorting the wide rows by the partition column.
    with unless_configured(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        matrix.withColumn("side", partition_expr).write.partitionBy("side").parquet(
            path
        )
    partition_paths = [f"{path}/{name}" for name in _LABEL_PARTITIONS]
    for partition_path in partition_paths:
        if not files.exists(spark, partition_path):
            matrix.filter("false").write.parquet(partition_path)
    return spark.read.schema(matrix.schema).parquet(*partition_paths)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled and unlabelled partitions written by :func:`write_matrix`."""
    return spark.read.parquet(*(f"{path}/{name}" for name in _LABEL_PARTITIONS))
