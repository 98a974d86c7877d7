"""Encode categorical columns as indicators, indexes and one-hot vectors."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features import application
from loanloom.features.catalog import Catalog
from loanloom.operators import encoding
from loanloom.operators.columns import pack_columns, string_columns
from loanloom.operators.combine import union_with_source
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, HISTORY_TABLES, LOAN_ID
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import write_table


def application_indicators(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Encode each application with a 0/1 indicator per category level, including null.

    The output table has one named column per indicator, listed in ``indicator_names.json``. The
    returned DataFrame has one array per categorical column.
    """
    df = application.select_category_source(
        application.read_all_applications(Sources(spark, source_dir))
    )
    categorical_columns = string_columns(df)
    catalog = Catalog.learn({"application": df})
    levels = catalog.levels("application")

    folder = resolve_output_folder(spark, output_dir)
    indicators_df = encoding.with_indicators(
        df.select(APPLICANT_ID, *categorical_columns), levels
    )
    stored_df = write_table(indicators_df, f"{folder}/application_indicators")
    catalog.save(spark, f"{folder}/indicator_names.json")

    def get_indicator_names(column: str) -> list[str]:
        return [name for name, level in levels.items() if level.column == column]

    return stored_df.select(
        APPLICANT_ID,
        *(
            pack_columns(get_indicator_names(c), "int").alias(c)
            for c in categorical_columns
        ),
    )


def string_index(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count the category levels in each history table and index them by descending frequency."""
    tables = Sources(spark, source_dir).tables(HISTORY_TABLES).items()
    indexes = {
        name: encoding.index_levels(df) for name, df in tables if string_columns(df)
    }
    return union_with_source(indexes, "table_name")


def one_hot_vectors(
    spark: SparkSession, source_dir: SourceDir, *, sparse: bool = False
) -> DataFrame:
    """Add a one-hot array or sparse vector for each categorical column of previous applications."""
    df = Sources(spark, source_dir)["previous_application"]
    categorical_df = df.select(LOAN_ID, *string_columns(df))
    return encoding.with_one_hot(
        categorical_df, encoding.fit_levels(categorical_df), sparse=sparse
    )


def encode_new_applications(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Index the categorical columns of new applications using a stored training ``vocabulary``.

    ``n_unseen`` counts each row's out-of-vocabulary levels, an early sign of data drift.
    """
    sources = Sources(spark, source_dir)
    train_df = sources["application_train"]
    test_df = sources["application_test"]
    categorical_columns = string_columns(train_df, without=application.BINARY_COLUMNS)
    vocabulary_path = f"{resolve_output_folder(spark, output_dir)}/vocabulary"
    vocabulary_df = write_table(
        encoding.index_levels(train_df.select(categorical_columns)), vocabulary_path
    )
    encoded_df = encoding.apply_string_indexes(
        test_df.select(APPLICANT_ID, *categorical_columns), vocabulary_df
    )
    return encoded_df.select(
        APPLICANT_ID, *(f"{name}_idx" for name in categorical_columns), "n_unseen"
    )
