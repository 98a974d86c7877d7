"""Missing value, sentinel, key and cardinality checks for the source tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    try_divide,
)

from loanloom.concurrency import run_in_parallel
from loanloom.features import application
from loanloom.operators import profiling
from loanloom.operators.combine import union_tables, union_with_source
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import (
    APPLICANT_ID,
    CREDIT_ID,
    HISTORY_TABLES,
    DAYS_SENTINEL,
    SENTINEL_COLUMNS,
    SOURCE_TABLES,
    TARGET,
)

_COVERAGE_FLAGS = {
    "has_bureau": "bureau",
    "has_previous": "previous_application",
    "has_pos_cash": "pos_cash_balance",
    "has_installments": "installments_payments",
    "has_credit_card": "credit_card_balance",
}


def _run_check_per_table(
    sources: Sources,
    check: Callable[[str, DataFrame], DataFrame],
    table_names: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    results = run_in_parallel(
        sources.spark, lambda name: check(name, sources[name]), table_names
    )
    return union_with_source(dict(zip(table_names, results)), "table_name")


def missing_profile(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Rank the columns with missing values in each source table by null count."""
    return _run_check_per_table(
        Sources(spark, source_dir), lambda _, df: profiling.profile_missing_values(df)
    )


def approx_column_cardinality(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Estimate each source column's distinct count to help predict the feature matrix size."""
    sources = Sources(spark, source_dir)
    return _run_check_per_table(
        sources, lambda _, df: profiling.estimate_cardinality(df)
    )


def sentinel_audit(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count the days sentinel in each numeric column and flag it as a placeholder or real value."""

    def check_sentinels(table_name: str, df: DataFrame) -> DataFrame:
        is_placeholder = col("column_name").isin(*SENTINEL_COLUMNS.get(table_name, ()))
        counts_df = profiling.count_sentinels(df, DAYS_SENTINEL)
        return counts_df.withColumn("is_placeholder", is_placeholder)

    return _run_check_per_table(Sources(spark, source_dir), check_sentinels)


def source_key_audit(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Report orphaned keys, duplicate rows and the most frequent key for each history table."""
    sources = Sources(spark, source_dir)
    applications_df = application.read_all_applications(sources)

    def check_foreign_key(table_name: str, df: DataFrame) -> DataFrame:
        if table_name == "bureau_balance":
            return profiling.audit_foreign_key(df, CREDIT_ID, sources["bureau"])
        return profiling.audit_foreign_key(df, APPLICANT_ID, applications_df)

    return _run_check_per_table(sources, check_foreign_key, HISTORY_TABLES)


def history_coverage(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute applicant counts and bad rates for each combination of available history tables.

    To avoid five joins, each table sets one bit for its applicants and a single aggregation
    combines the bits into a bitmask.
    """
    sources = Sources(spark, source_dir)
    history_dfs = sources.tables(_COVERAGE_FLAGS.values()).values()
    applicants_df = application.filter_eligible(
        application.read_all_applications(sources)
    )
    bitmask_dfs = [
        df.selectExpr(APPLICANT_ID, f"{1 << bit} AS bits")
        for bit, df in enumerate(history_dfs)
    ]
    bitmask_dfs.append(
        applicants_df.selectExpr(APPLICANT_ID, "0 AS bits", TARGET, "true AS applied")
    )
    flags = [
        expr(f"getbit(bits, {bit}) = 1 AS {name}")
        for bit, name in enumerate(_COVERAGE_FLAGS)
    ]
    return (
        union_tables(bitmask_dfs)
        .groupBy(APPLICANT_ID)
        .agg(
            bit_or("bits").alias("bits"),
            F.max(TARGET).alias(TARGET),
            bool_or("applied").alias("applied"),
        )
        .filter("applied")
        .groupBy(*flags)
        .agg(
            count(TARGET).alias("n_labelled"),
            count_if(isnull(TARGET)).alias("n_unlabelled"),
            count_if(col(TARGET) == 1).alias("n_positive"),
        )
        .withColumn("bad_rate", try_divide("n_positive", "n_labelled"))
    )
