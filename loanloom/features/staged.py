"""Build the full feature matrix in checkpointed stages so that long builds can be resumed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanloom.concurrency import run_in_parallel
from loanloom.features.catalog import Catalog
from loanloom.features.matrix import (
    BLOCKS,
    FeatureBlock,
    FullMatrix,
    get_feature_names,
    join_blocks,
    fit_catalog,
)
from loanloom.functions.names import digest
from loanloom.operators.combine import union_with_source
from loanloom.sources.folder import Sources
from loanloom.sources.schemas import APPLICANT_ID
from loanloom.storage import files
from loanloom.storage.versioned import AppendTable

MATRIX_STAGE = "matrix"
STAGES = (*(block.name for block in BLOCKS), MATRIX_STAGE)


class StagedMatrix:
    """Materializes one table per feature block and one for the matrix under ``base_dir``.

    Each stage is committed with an input fingerprint covering its category levels and the names,
    sizes and timestamps of its source files. A stage is up to date only while that fingerprint
    matches, so later runs rebuild only the stages whose sources have changed.
    """

    def __init__(self, sources: Sources, base_dir: str):
        self._sources = sources
        self._tables = {
            stage: AppendTable(sources.spark, f"{base_dir}/{stage}") for stage in STAGES
        }
        fingerprints = run_in_parallel(
            sources.spark, lambda block: sources.identity(block.inputs), BLOCKS
        )
        catalog_file = f"{base_dir}/catalogs/{digest(fingerprints)}.json"
        if not files.exists(sources.spark, catalog_file):
            fit_catalog(sources).save(sources.spark, catalog_file)
        self._catalog = Catalog.load(sources.spark, catalog_file)
        self._identities = {
            block.name: digest(
                fingerprint, *map(self._catalog.levels, [block.name, *block.inputs])
            )
            for block, fingerprint in zip(BLOCKS, fingerprints)
        }
        self._identities[MATRIX_STAGE] = digest(self._identities)

    def build(self, stop_after: int = len(STAGES)) -> None:
        """Build any of the first ``stop_after`` stages that are missing or stale."""
        run_id = max((run_id for run_id, _ in self._commits().values()), default=0) + 1
        pending_stages = set(STAGES[:stop_after]) - set(self._runs())

        def write_stage(stage: str, df: DataFrame) -> None:
            self._tables[stage].replace(df, f"{run_id}-{self._identities[stage]}")

        def write_block(block: FeatureBlock) -> None:
            write_stage(block.name, block.full(self._sources, self._catalog))

        run_in_parallel(
            self._sources.spark,
            write_block,
            (b for b in BLOCKS if b.name in pending_stages),
        )
        if MATRIX_STAGE in pending_stages:
            write_stage(
                MATRIX_STAGE, join_blocks({b.name: self.read(b.name) for b in BLOCKS})
            )

    def read(self, stage: str = MATRIX_STAGE) -> DataFrame:
        return self._tables[stage].read()

    def matrix(self) -> FullMatrix:
        return FullMatrix(self.read(), self._catalog, self._identities[MATRIX_STAGE])

    def shapes(self) -> DataFrame:
        """Report each stage's run id, row count, rows matched in the matrix, and feature count."""
        matrix_keys_df = self.read().select(APPLICANT_ID, lit(True).alias("matched"))

        def summarize_stage(stage: str, run_id: int) -> DataFrame:
            stage_df = self.read(stage)
            return (
                stage_df.select(APPLICANT_ID)
                .join(matrix_keys_df, APPLICANT_ID, "left")
                .selectExpr(
                    f"{run_id} AS built_in_run",
                    "count(1) AS n_rows",
                    "count(matched) AS n_matched",
                    f"{len(get_feature_names(stage_df))} AS n_features",
                )
            )

        summaries = {
            stage: summarize_stage(stage, run_id)
            for stage, run_id in self._runs().items()
        }
        return union_with_source(summaries, "stage")

    def _commits(self) -> dict[str, tuple[int, str]]:
        """Map each committed stage to the run id and input fingerprint of its latest commit."""
        tables = self._tables.items()
        labels = {
            stage: table.latest.label.split("-")
            for stage, table in tables
            if table.latest
        }
        return {
            stage: (int(run_id), fingerprint)
            for stage, (run_id, fingerprint) in labels.items()
        }

    def _runs(self) -> dict[str, int]:
        """Map each up-to-date stage to the id of the run that built it."""
        commits = self._commits().items()
        current_fingerprints = self._identities
        return {
            stage: run_id
            for stage, (run_id, fingerprint) in commits
            if fingerprint == current_fingerprints[stage]
        }
