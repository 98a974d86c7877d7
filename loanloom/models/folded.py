"""A feature matrix prepared for cross-validation and materialized once for all subsequent fits."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull

from loanloom.features.matrix import get_feature_names
from loanloom.functions.names import digest
from loanloom.functions.sql_text import array_of, is_finite
from loanloom.models.fit_input import FEATURES, sharing_checks
from loanloom.models.layout import GAP, LEVEL, Layout, FeatureSlot
from loanloom.models.partitions import choose_num_partitions
from loanloom.operators.encoding import fit_levels
from loanloom.operators.folds import FOLD, FoldConfig, with_shuffled_folds
from loanloom.sources.schemas import APPLICANT_ID, TARGET
from loanloom.storage.tables import materialize

# A fit leaves cores idle between its many short jobs, so keep tasks from other fits queued.
_TASKS_PER_CORE = 3
_MAX_CONCURRENT_FITS = 16


class FoldSplit(NamedTuple):
    """The training and held-out rows for one fold, with their feature vectors.

    ``shared_aucs`` maps the learners evaluated from a single fit to their AUC (None until known).
    """

    fold: int
    training: DataFrame
    held_out: DataFrame
    shared_aucs: dict | None = None


class _FoldStats(NamedTuple):
    """Statistics for one input in one fold. ``gap_pattern`` hashes the rows where it is null."""

    n_rows: int
    n_known: int
    n_finite: int
    amount: float
    gap_pattern: int | None


class _InputStats(NamedTuple):
    """The array position and per-fold statistics of a numeric feature or category level."""

    slot: FeatureSlot
    position: int
    totals: Mapping[int, _FoldStats]

    @property
    def has_infinity(self) -> bool:
        return any(stats.n_finite < stats.n_known for stats in self.totals.values())


class _PartitionCache:
    """Caches repartitioned rows for reuse across all folds and views of a matrix."""

    def __init__(self):
        self._dealt, self._lock = {}, Lock()

    def labelled(self, source_df: DataFrame, n_partitions: int) -> DataFrame:
        df = source_df.filter(isnotnull(FOLD))
        if n_partitions == 1:
            return df.coalesce(1)
        # MLlib samples rows by position, so sort to make the order after the shuffle deterministic.
        df = df.repartition(n_partitions, APPLICANT_ID).sortWithinPartitions(
            FOLD, APPLICANT_ID
        )
        with self._lock:
            if (source_df, n_partitions) not in self._dealt:
                # Unlike a table, a checkpoint preserves the exact partitioning when read back.
                self._dealt[source_df, n_partitions] = df.checkpoint()
            return self._dealt[source_df, n_partitions]


@dataclass(frozen=True)
class FoldedMatrix:
    """Rows of applicant ID, target, fold and an array of raw values. Unlabelled rows have no fold.

    A fold's category levels, missing indicators and fill values are fitted on the other folds
    only, so held-out and unlabelled values never leak into a model.
    """

    rows: DataFrame
    folding: FoldConfig
    fold_sizes: Mapping[int, int]
    names: Sequence[str]
    inputs: Sequence[_InputStats]
    identity: str
    keeps_infinities: bool = True
    shares_cores: bool = True
    _deals: _PartitionCache = field(
        default_factory=_PartitionCache, repr=False, compare=False
    )

    @classmethod
    def store(
        cls, matrix_df: DataFrame, fold_config: FoldConfig, source_id: str | None = None
    ) -> "FoldedMatrix":
        """Assign folds to the matrix and materialize it in shared scratch storage.

        The input need not be materialized: its numeric features are computed only once.
        ``source_id`` identifies its source files. If omitted, no earlier results are reused.
        """
        names = get_feature_names(matrix_df)
        fitted_levels = fit_levels(matrix_df.filter(isnotnull(TARGET)))
        levels = {
            name: sorted(column_levels) for name, column_levels in fitted_levels.items()
        }
        slots = [
            slot for slot in Layout.of(names, levels, {}).slots if slot.kind != GAP
        ]
        values_sql = array_of((slot.source for slot in slots), "double")
        packed_df = matrix_df.selectExpr(
            APPLICANT_ID, TARGET, f"{values_sql} AS values"
        )
        source_id = source_id or uuid.uuid4().hex
        return cls._of_packed(
            packed_df, dict(enumerate(slots)), fold_config, names, source_id
        )

    @classmethod
    def _of_packed(
        cls,
        packed_df: DataFrame,
        slots: Mapping[int, FeatureSlot],
        fold_config: FoldConfig,
        names: Sequence[str],
        source_id: str,
    ) -> "FoldedMatrix":
        folded_df = materialize(
            with_shuffled_folds(packed_df, APPLICANT_ID, TARGET, fold_config)
        )
        input_stats = _collect_input_stats(folded_df, slots)
        fold_sizes = {
            fold: stats.n_rows for fold, stats in input_stats[0].totals.items()
        }
        if len(fold_sizes) < fold_config.n_folds:
            raise ValueError(
                f"there are too few labelled rows for {fold_config.n_folds} folds"
            )
        return cls(folded_df, fold_config, fold_sizes, names, input_stats, source_id)

    def refolded(self, fold_config: FoldConfig) -> "FoldedMatrix":
        """Return a copy with reassigned folds, without recomputing the source matrix."""
        slots = {feature.position: feature.slot for feature in self.inputs}
        matrix = self._of_packed(
            self.rows.drop(FOLD), slots, fold_config, self.names, self.identity
        )
        return replace(
            matrix,
            keeps_infinities=self.keeps_infinities,
            shares_cores=self.shares_cores,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def folds(self) -> range:
        return range(1, self.folding.n_folds + 1)

    @property
    def fits_at_once(self) -> int:
        """Number of concurrent fits: just enough to use idle cores, as each caches its own data."""
        target_tasks = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        if self._training_partitions >= 2 * target_tasks:
            return 1
        return min(
            _MAX_CONCURRENT_FITS, max(2, target_tasks // self._training_partitions)
        )

    def signature(self) -> str:
        """Return a fingerprint of the source files, fold config and feature selection."""
        return digest(self.identity, self.folding, self.names, self.keeps_infinities)

    def only(self, names: Collection[str]) -> "FoldedMatrix":
        """Return a view with the same rows and folds, restricted to the named features."""
        inputs = [feature for feature in self.inputs if feature.slot.column in names]
        return replace(
            self, names=[name for name in self.names if name in names], inputs=inputs
        )

    def without_infinities(self) -> "FoldedMatrix":
        """Drop features that are infinite in a labelled row; treat other infinities as missing."""
        infinite_columns = {
            feature.slot.column for feature in self.inputs if feature.has_infinity
        }
        return replace(
            self.only(set(self.names) - infinite_columns), keeps_infinities=False
        )

    def for_one_fit(self) -> "FoldedMatrix":
        """Return a view partitioned for a single fit that uses all cores."""
        return replace(self, shares_cores=False)

    @contextmanager
    def split(self, fold: int) -> Iterator[FoldSplit]:
        """Yield a fold's training/held-out split, caching the data its fits read until exit."""
        labelled_df = self.labelled_vectors(fold)
        in_fold = col(FOLD) == fold
        train_df = labelled_df.filter(~in_fold)
        held_out_df = labelled_df.filter(in_fold).persist()
        try:
            with sharing_checks(train_df):
                yield FoldSplit(fold, train_df, held_out_df)
        finally:
            held_out_df.unpersist()

    def labelled_vectors(self, fold: int | None) -> DataFrame:
        """Return the labelled rows of :meth:`vectors`, in partitions sized for training."""
        labelled_df = self._deals.labelled(self.rows, self._training_partitions)
        return replace(self, rows=labelled_df).vectors(fold)

    def vectors(self, fold: int | None) -> DataFrame:
        """Return all rows with ``features`` for a model holding out ``fold`` (None: no holdout)."""
        return self.vectors_for(self.layout(fold))

    def vectors_for(self, layout: Layout) -> DataFrame:
        positions = {
            (stats.slot.column, stats.slot.level): stats.position
            for stats in self.inputs
        }
        features = layout.dense_from(
            "values", [positions[s.column, s.level] for s in layout.slots]
        )
        return self.rows.select(APPLICANT_ID, TARGET, FOLD, features.alias(FEATURES))

    def layout(self, fold: int | None) -> Layout:
        """Build the vector layout from the rows outside ``fold``.

        Levels absent from those rows get no slot. Missing values are mean-imputed and flagged.
        Columns with identical null patterns, such as those from one history, share an indicator.
        """
        slots, seen_patterns = [], set()
        for feature in self.inputs:
            train_stats = [
                s for fold_id, s in sorted(feature.totals.items()) if fold_id != fold
            ]
            value_sum = sum(s.amount for s in train_stats)
            if feature.slot.kind == LEVEL:
                slots += [feature.slot] if value_sum else []
                continue
            n_finite = sum(s.n_finite for s in train_stats)
            slots.append(
                feature.slot._replace(fill=value_sum / n_finite if n_finite else 0.0)
            )
            null_pattern = tuple(s.gap_pattern for s in train_stats)
            if (
                any(s.n_known < s.n_rows for s in train_stats)
                and null_pattern not in seen_patterns
            ):
                seen_patterns.add(null_pattern)
                slots.append(FeatureSlot(feature.slot.column, GAP))
        return Layout(slots, self.keeps_infinities)

    @property
    def _training_partitions(self) -> int:
        n_cells = sum(self.fold_sizes.values()) * len(self.inputs)
        return choose_num_partitions(
            self.spark, n_cells, len(self.folds) if self.shares_cores else 1
        )


def _collect_input_stats(
    df: DataFrame, slots: Mapping[int, FeatureSlot]
) -> list[_InputStats]:
    """Compute each input's statistics, collecting one row per input and fold to the driver."""
    finite_sql = is_finite("value")
    id_hash_sql = f"xxhash64({APPLICANT_ID}) AS who"
    stats_df = (
        df.filter(isnotnull(FOLD))
        .selectExpr(FOLD, id_hash_sql, "posexplode(values) AS (position, value)")
        .groupBy("position", FOLD)
        .agg(
            count("*"),
            count("value"),
            expr(f"count(value) FILTER (WHERE {finite_sql})"),
            expr(f"sum(IF({finite_sql}, value, 0))"),
            expr("bit_xor(who) FILTER (WHERE value IS NULL)"),
        )
    )
    fold_stats = defaultdict(dict)
    for position, fold, *aggregates in stats_df.collect():
        fold_stats[position][fold] = _FoldStats(*aggregates)
    return [
        _InputStats(slot, position, fold_stats[position])
        for position, slot in slots.items()
    ]
