"""Jobs that score applicants with previously saved models, without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanloom.features import bureau, matrix
from loanloom.features.catalog import Catalog
from loanloom.functions.names import digest
from loanloom.incremental.credit_register import CreditRegister
from loanloom.models.saved import CATALOG_FILE, SavedModels
from loanloom.models.scorer import Scorer, prediction
from loanloom.operators.combine import left_join_all
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID, HISTORY_TABLES
from loanloom.storage import files
from loanloom.storage.exports import write_submission
from loanloom.storage.runs import get_or_create_run
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import materialize, write_table
from loanloom.storage.versioned import KeyedTable

_UNLABELLED = "application_test"
_SCORING_TABLES = (_UNLABELLED, *HISTORY_TABLES)


def _build_scoring_matrix(sources: Sources, catalog: Catalog) -> DataFrame:
    return matrix.join_blocks(
        matrix.build_full_blocks_for_table(sources, catalog, _UNLABELLED)
    )


def score_with_saved_model(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    run_id: int | None = None,
    debug: bool = False,
) -> DataFrame:
    """Score the unlabelled applicants with the saved fold models of every preset.

    ``model_dir`` is the output folder of a K-fold job, or a folder containing the tables
    ``saved_models``, ``saved_splits`` and ``saved_leaves``. It defaults to the source folder.
    ``run_id`` selects a run from those tables and defaults to the latest. Writes ``scores`` and,
    unless ``debug`` is set, ``<preset>.csv`` to ``saved_model_scores/run-<n>``.
    """
    sources = Sources(spark, source_dir)
    models = SavedModels.open(Sources(spark, model_dir or source_dir), run_id)

    def write_scores(run_dir: str) -> None:
        catalog = models.catalog(sources)
        matrix_df = materialize(_build_scoring_matrix(sources, catalog))
        scores_df = write_table(models.score(matrix_df, catalog), f"{run_dir}/scores")
        for (preset,) in scores_df.select("preset").distinct().collect():
            preset_scores_df = scores_df.filter(col("preset") == preset)
            write_submission(preset_scores_df, f"{run_dir}/{preset}.csv", debug=debug)

    settings = {
        "data": sources.identity(_SCORING_TABLES),
        "by": models.identity,
        "debug": debug,
    }
    folder = f"{resolve_output_folder(spark, output_dir)}/saved_model_scores"
    return spark.read.parquet(
        f"{get_or_create_run(spark, folder, settings, write_scores)}/scores"
    )


def score_with_saved_scorer(
    spark: SparkSession, source_dir: SourceDir, *, scorer_dir: str
) -> DataFrame:
    """Score unlabelled applicants with one saved model trained on the compact or full matrix."""
    sources = Sources(spark, source_dir)
    catalog_file = f"{scorer_dir}/{CATALOG_FILE}"
    if files.exists(spark, catalog_file):
        matrix_df = _build_scoring_matrix(sources, Catalog.load(spark, catalog_file))
    else:
        matrix_df = matrix.join_blocks(
            matrix.build_compact_blocks_for_table(sources, _UNLABELLED)
        )
    return (
        Scorer.load(spark, scorer_dir)
        .score(matrix_df)
        .select(APPLICANT_ID, "probability", prediction())
    )


def rescore_after_deliveries(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Merge the bureau deliveries and rescore only the applicants whose credits changed.

    The first run writes the credits, ``features`` and ``scores`` tables. Later runs merge new
    deliveries incrementally; changing the models or other sources starts a new set of tables.
    ``rescored`` is true if any delivery has affected the row, and ``probability_before`` is its
    score before the latest such delivery. Models are resolved as in :func:`score_with_saved_model`.
    """
    sources = Sources(spark, source_dir)
    models = SavedModels.open(Sources(spark, model_dir or source_dir), run_id)
    fingerprint = digest(sources.identity(_SCORING_TABLES), models.identity)
    folder = f"{resolve_output_folder(spark, output_dir)}/rescoring/{fingerprint}"
    catalog = models.catalog(sources)
    register = CreditRegister(spark, folder)
    # Each commit is labelled with the version of the credits table it was computed from.
    features_table = KeyedTable(spark, f"{folder}/features", [APPLICANT_ID])
    scores_table = KeyedTable(spark, f"{folder}/scores", [APPLICANT_ID, "preset"])

    def score(df: DataFrame) -> DataFrame:
        return models.score(df, catalog).drop("n_models")

    def refresh_scores() -> None:
        commit_label = features_table.latest.label
        if not scores_table.version:
            initial_cols = {
                "probability_before": col("probability"),
                "rescored": lit(False),
            }
            scores_table.upsert(
                score(features_table.read()).withColumns(initial_cols), commit_label
            )
        elif not scores_table.has(commit_label):
            changed_df = features_table.written_under(commit_label)
            previous_scores_df = scores_table.read(
                only=changed_df.select(APPLICANT_ID)
            ).selectExpr(
                *scores_table.key,
                "probability AS probability_before",
                "true AS rescored",
            )
            scores_table.upsert(
                score(changed_df).join(previous_scores_df, scores_table.key),
                commit_label,
            )

    register.start_from(sources["bureau"])
    if not features_table.version:
        features_table.upsert(
            _build_scoring_matrix(sources, catalog), str(register.credits.version)
        )
    refresh_scores()

    register.merge(sources["bureau_csv_lines"])
    affected_applicants_df = materialize(
        register.owners_of_changes(since=int(features_table.latest.label))
    )
    stale_df = features_table.read(only=affected_applicants_df)
    with register.history_of(
        stale_df.select(APPLICANT_ID), sources["bureau_balance"]
    ) as history:
        bureau_features_df = bureau.full(*history, catalog)
        other_features_df = stale_df.drop(
            *set(bureau_features_df.columns) - {APPLICANT_ID}
        )
        refreshed_df = left_join_all(
            other_features_df, [bureau_features_df], APPLICANT_ID
        ).select(stale_df.columns)
        features_table.upsert(refreshed_df, str(register.credits.version))
    refresh_scores()
    return scores_table.read().select(
        *scores_table.key, "probability_before", "probability", "rescored"
    )
