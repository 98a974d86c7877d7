"""Jobs that validate and profile feature matrices and preprocess them for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, unwrap_udt

from loanloom.features import matrix
from loanloom.models.folded import FEATURES
from loanloom.models.layout import Layout
from loanloom.models.preparation import Preparation
from loanloom.operators.cleaning import find_infinities, remove_infinities
from loanloom.operators.columns import numeric_columns
from loanloom.operators.encoding import sparse_vector
from loanloom.operators.profiling import summarize_by_group
from loanloom.operators.quantiles import lower_medians
from loanloom.operators.roc import column_auc
from loanloom.plans.matrices.build import load_full_matrix_rows
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET
from loanloom.storage import files
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import materialize, write_table


def infinite_column_screen(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """List the full matrix's columns with infinities, and write ``matrix_finite`` without them.

    A column with infinities only in unlabelled rows is kept, with those values set to null.
    """
    folder = resolve_output_folder(spark, output_dir)
    matrix_df = load_full_matrix_rows(spark, source_dir, stored=True)
    report_df = write_table(
        find_infinities(matrix_df, TARGET), f"{folder}/infinite_columns"
    )
    matrix.write_matrix(
        remove_infinities(matrix_df, report_df), f"{folder}/matrix_finite"
    )
    return report_df


def matrix_split_profile(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compare each compact feature between training and scoring rows to detect drift."""
    matrix_df = matrix.join_blocks(
        matrix.build_compact_blocks(Sources(spark, source_dir))
    )
    flagged_df = matrix_df.withColumn("labelled", isnotnull(TARGET))
    return summarize_by_group(
        flagged_df, numeric_columns(matrix_df, NON_FEATURE_COLUMNS), "labelled"
    )


def single_feature_auc(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the univariate AUC of each compact feature; ``strength`` ignores the direction.

    Values are compared at six decimal places so that summation order does not break ties.
    """
    blocks = matrix.build_compact_blocks_for_table(
        Sources(spark, source_dir), "application_train"
    )
    matrix_df = matrix.join_blocks(blocks)
    auc_df = column_auc(
        matrix_df, numeric_columns(matrix_df, NON_FEATURE_COLUMNS), TARGET, decimals=6
    )
    strength = expr("greatest(auc, 1 - auc)")
    return auc_df.withColumnRenamed("score_name", "feature").withColumn(
        "strength", strength
    )


def assemble_features(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Assemble the compact matrix into imputed feature vectors with missing-value indicators.

    Category levels and medians are fitted on labelled rows only and saved to ``preparation.json``.
    """
    matrix_df = materialize(
        matrix.join_blocks(matrix.build_compact_blocks(Sources(spark, source_dir)))
    )
    preparation = Preparation.learn(matrix_df.filter(isnotnull(TARGET)), lower_medians)
    preparation.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/preparation.json"
    )
    return matrix_df.select(
        APPLICANT_ID,
        TARGET,
        preparation.values().alias("features"),
        preparation.missing().alias("missing"),
    )


def sparse_learner_vectors(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Encode the compact matrix as sparse vectors with one-hot and missing-value indicators.

    Writes MLlib vectors to ``learner_vectors`` and each slot's column and category level to
    ``layout.json``. The layout is fitted on labelled rows only. The returned DataFrame unpacks
    each stored vector into its size, indices and values.
    """
    folder = resolve_output_folder(spark, output_dir)
    matrix_df = materialize(
        matrix.join_blocks(matrix.build_compact_blocks(Sources(spark, source_dir)))
    )
    layout = Layout.learn(matrix_df.filter(isnotnull(TARGET)), fill_with_means=False)
    vector_col = sparse_vector(len(layout.slots), *layout.sparse()).alias(FEATURES)
    vectors_df = write_table(
        matrix_df.select(APPLICANT_ID, TARGET, vector_col), f"{folder}/learner_vectors"
    )
    files.publish_json(spark, f"{folder}/layout.json", layout.to_json())
    field_aliases = {"size": "vector_size", "indices": "slots", "values": "slot_values"}
    unpacked_cols = (
        unwrap_udt(FEATURES)[field].alias(name) for field, name in field_aliases.items()
    )
    return vectors_df.select(APPLICANT_ID, TARGET, *unpacked_cols)
