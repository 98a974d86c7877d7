"""Streaming feature computation and scoring for applications, using static history tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.concurrency import run_in_parallel
from loanloom.features import application, matrix
from loanloom.models.learners import BoostedTrees
from loanloom.models.scorer import Scorer, prediction
from loanloom.operators.combine import left_join_all
from loanloom.sources.folder import SourceDir, Sources
from loanloom.sources.schemas import APPLICANT_ID
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import materialize, measured
from loanloom.storage.versioned import AppendTable, KeyedTable
from loanloom.streaming.runner import FILES_PER_BATCH, run_stream


def _load_or_build_rollups(sources: Sources, folder: str) -> dict[str, KeyedTable]:
    """Return the five compact roll-ups. Reruns rebuild only those whose source files changed."""

    def load_or_build(block: matrix.FeatureBlock) -> tuple[str, KeyedTable]:
        path = f"{folder}/history_rollups/{block.name}/{sources.identity(block.inputs)}"
        table = KeyedTable(sources.spark, path, [APPLICANT_ID])
        if not table.version:
            table.upsert(block.compact(sources))
        return block.name, table

    return dict(run_in_parallel(sources.spark, load_or_build, matrix.HISTORY_BLOCKS))


def _append_enriched_applications(
    stream: DataFrame,
    rollups: Mapping[str, KeyedTable],
    folder: str,
    follow: bool,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join streamed applications to their roll-ups, apply ``transform`` and append the result.

    Only the roll-up buckets containing the batch's applicants are read. They are then filtered to
    those applicants, which avoids a shuffle as long as the keys are small enough to broadcast.
    """
    table = AppendTable(stream.sparkSession, f"{folder}/rows")

    def append_batch(batch: DataFrame, label: str) -> None:
        with measured(batch):
            keys = batch.select(APPLICANT_ID)
            batch_rollups = [rollup.read(only=keys) for rollup in rollups.values()]
            table.append(
                transform(left_join_all(batch, batch_rollups, APPLICANT_ID)), label
            )

    run_stream(stream, folder, append_batch, follow)
    return table.read()


def stream_application_features(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append the compact feature matrix row of every new application to a table.

    The stored table has one column per feature. The result packs each feature block into an array.
    """
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, output_dir)
    rollups = _load_or_build_rollups(sources, folder)
    stream = application.compact(sources.stream("application_test", files_per_batch))
    features = _append_enriched_applications(
        stream, rollups, f"{folder}/feature_stream", follow
    )
    blocks = {name: rollup.read() for name, rollup in rollups.items()}
    return matrix.pack_by_block(features, {matrix.APPLICATION.name: stream, **blocks})


def stream_application_scoring(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append a score for every new application to a table, using the saved ``scorer``.

    A scorer is trained and saved first if ``output_dir`` has none. The result also includes
    ``batch_probability``, computed in batch mode, to show that streaming and batch scores match.
    """
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, output_dir)
    rollups = _load_or_build_rollups(sources, folder)

    def build_feature_matrix(table_name: str) -> DataFrame:
        blocks = [rollup.read() for rollup in rollups.values()]
        return left_join_all(
            application.compact(sources[table_name]), blocks, APPLICANT_ID
        )

    if not Scorer.is_saved(spark, f"{folder}/scorer"):
        train_df = materialize(build_feature_matrix("application_train"))
        Scorer.train(train_df, BoostedTrees()).save(spark, f"{folder}/scorer")
    scorer = Scorer.load(spark, f"{folder}/scorer")

    def score(features: DataFrame) -> DataFrame:
        return scorer.score(features).select(APPLICANT_ID, "probability", prediction())

    stream = application.compact(sources.stream("application_test", files_per_batch))
    scores = _append_enriched_applications(
        stream, rollups, f"{folder}/score_stream", follow, score
    )
    batch_scores = scorer.score(
        build_feature_matrix("application_test"), "batch_probability"
    )
    return left_join_all(
        scores, [batch_scores.select(APPLICANT_ID, "batch_probability")], APPLICANT_ID
    )
