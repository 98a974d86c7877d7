"""Feature vector assembly, with missing-value indicators and one-hot encoded categories."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type

from loanloom.features.matrix import get_feature_names
from loanloom.functions.sql_text import array_literal, array_of, quote, text_literal
from loanloom.models.preparation import LARGE_SENTINEL, impute_expr, finite_means
from loanloom.operators.encoding import Levels, fit_levels, level_index

NUMBER, GAP, LEVEL = "number", "gap", "level"

# Small enough for NumPy's temporary arrays to fit in the CPU cache.
_CELLS_PER_STEP = 2**17


class FeatureSlot(NamedTuple):
    """A vector element: a column's numeric value, its missing indicator, or one of its levels."""

    column: str
    kind: str
    level: str | None = None
    fill: float = 0.0

    @property
    def source(self) -> str:
        """SQL expression for the raw value that this slot is derived from."""
        column_sql = quote(self.column)
        return (
            f"{column_sql} <=> {text_literal(self.level)}"
            if self.kind == LEVEL
            else column_sql
        )


@dataclass(frozen=True)
class Layout:
    """The slots of a feature vector. Infinities count as missing unless ``keeps_infinities``."""

    slots: Sequence[FeatureSlot]
    keeps_infinities: bool = False

    @classmethod
    def of(
        cls, names: Iterable[str], levels: Levels, fills: dict[str, float]
    ) -> "Layout":
        """Build a layout with a slot per category level and two per non-categorical column."""
        slots = []
        for name in names:
            if name in levels:
                slots += [FeatureSlot(name, LEVEL, level) for level in levels[name]]
            else:
                slots += [
                    FeatureSlot(name, NUMBER, fill=fills.get(name, 0.0)),
                    FeatureSlot(name, GAP),
                ]
        return cls(slots)

    @classmethod
    def learn(cls, train_df: DataFrame, *, fill_with_means: bool = True) -> "Layout":
        """Fit category levels and imputation means for all feature columns."""
        names = get_feature_names(train_df)
        levels = fit_levels(train_df.select(*map(quote, names)))
        numeric_cols = [name for name in names if name not in levels]
        return cls.of(
            names,
            levels,
            finite_means(train_df, numeric_cols) if fill_with_means else {},
        )

    @classmethod
    def from_json(cls, data: dict) -> "Layout":
        return cls(
            [FeatureSlot(**slot) for slot in data["slots"]], data["keeps_infinities"]
        )

    def to_json(self) -> dict:
        slots = [slot._asdict() for slot in self.slots]
        return {"slots": slots, "keeps_infinities": self.keeps_infinities}

    def check(self, df: DataFrame) -> None:
        missing_columns = sorted({slot.column for slot in self.slots} - set(df.columns))
        if missing_columns:
            raise ValueError(f"the input lacks the feature columns {missing_columns}")

    def dense(self) -> Column:
        """Return an expression that assembles a matrix row into a dense feature vector."""
        sources = array_of((slot.source for slot in self.slots), "double")
        fills = array_literal(
            [None if s.kind == GAP else s.fill for s in self.slots], "double"
        )
        imputed = impute_expr("value", "fill", keep_infinities=self.keeps_infinities)
        value = f"IF(fill IS NULL, double({imputed} IS NULL), {imputed})"
        return array_to_vector(
            expr(f"zip_with({sources}, {fills}, (value, fill) -> {value})")
        )

    def dense_from(self, array_column: str, positions: Sequence[int]) -> Column:
        """Like :meth:`dense`, but read each slot's source from its position in an array column.

        All arrays must have the same length. This runs once per fold, so it uses a vectorized
        UDF; Spark would interpret a lambda for every element.
        """
        take_idx = np.array(positions, np.intp)
        fills = np.array([slot.fill for slot in self.slots])
        indicator_idx = np.flatnonzero([slot.kind == GAP for slot in self.slots])
        keeps_infinities = self.keeps_infinities
        fields = list(to_arrow_type(VectorUDT()))

        def assemble_chunk(chunk: pa.Array) -> pa.Array:
            def gather_slots(flat: pa.Array) -> np.ndarray:
                return (
                    flat.to_numpy(zero_copy_only=False)
                    .reshape(len(chunk), -1)
                    .take(take_idx, 1)
                )

            sources = chunk.flatten()
            cells = gather_slots(sources)
            if keeps_infinities:
                np.copysign(LARGE_SENTINEL, cells, out=cells, where=np.isinf(cells))
            is_missing = (
                gather_slots(sources.is_null())
                if keeps_infinities
                else ~np.isfinite(cells)
            )
            np.copyto(cells, fills, where=is_missing)
            cells[:, indicator_idx] = is_missing[:, indicator_idx]
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * len(take_idx)
            is_dense = pa.array(np.ones(len(chunk), np.int8))
            size, indices = (pa.nulls(len(chunk), field.type) for field in fields[1:3])
            values = pa.ListArray.from_arrays(offsets, cells.ravel(), fields[3].type)
            return pa.StructArray.from_arrays(
                [is_dense, size, indices, values], fields=fields
            )

        @arrow_udf(VectorUDT())
        def assemble_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunk_size = 1 + _CELLS_PER_STEP // (1 + len(take_idx))
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    yield assemble_chunk(batch.slice(start, chunk_size))

        return assemble_vectors(array_column)

    def sparse(self) -> tuple[Column, Column]:
        """Return the ascending indices and the values of a matrix row's sparse vector.

        A numeric column sets its value slot or the missing indicator after it, as laid out by
        :meth:`of`. A categorical column sets its level's slot, or none if null or unseen.
        """
        indices, values, levels = [], [], {}
        for slot in self.slots:
            levels.setdefault(slot.column, []).append(slot.level)
        offset = 0
        for column, column_levels in levels.items():
            if self.slots[offset].kind == LEVEL:
                index = f"nullif({level_index(column, column_levels)}, {len(column_levels)})"
                indices.append(f"{offset} + {index}")
                values.append(f"IF({index} IS NULL, NULL, 1)")
            else:
                value = impute_expr(
                    quote(column), "NULL", keep_infinities=self.keeps_infinities
                )
                indices.append(f"{offset} + int({value} IS NULL)")
                values.append(f"coalesce({value}, 1)")
            offset += len(column_levels)
        return tuple(
            array_compact(expr(array_of(exprs, element_type)))
            for exprs, element_type in ((indices, "int"), (values, "double"))
        )

    def by_column(self, weights: Iterable[float]) -> dict[str, float]:
        """Sum per-slot weights, such as feature importances, by source column."""
        totals = {}
        for slot, weight in zip(self.slots, weights, strict=True):
            totals[slot.column] = totals.get(slot.column, 0.0) + float(weight)
        return totals
