"""Incremental aggregation that merges new batches without rescanning earlier ones."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from loanloom.functions.sql_text import quote, text_literal
from loanloom.operators.rollup import Statistic
from loanloom.storage.tables import measured
from loanloom.storage.versioned import KeyedTable


class _PartialAggregate(NamedTuple):
    """SQL templates to compute a per-key partial aggregate and merge its old and new values."""

    of_rows: str | None
    merged: str


class _StatisticFormula(NamedTuple):
    """The partial aggregates a statistic requires, and the SQL template for its final value."""

    parts: Sequence[str]
    value: str


_MERGE_SUM_SQL = "coalesce(old.{0} + new.{0}, old.{0}, new.{0})"

# Merge squared deviations with the Chan-Golub-LeVeque formula. Unlike a sum of squares, it is
# numerically stable for large values with small variance.
_MERGE_M2_SQL = """coalesce(
    old.{m2} + new.{m2}
        + pow(try_divide(old.{sum}, old.{n}) - try_divide(new.{sum}, new.{n}), 2)
        * try_divide(double(old.{n}) * new.{n}, old.{n} + new.{n}),
    old.{m2}, new.{m2}
)"""

_PARTIAL_AGGREGATES = {
    "rows": _PartialAggregate("count(1)", _MERGE_SUM_SQL.format("{rows}")),
    "n": _PartialAggregate("count({x})", _MERGE_SUM_SQL.format("{n}")),
    "sum": _PartialAggregate("sum({x})", _MERGE_SUM_SQL.format("{sum}")),
    "min": _PartialAggregate("min({x})", "least(old.{min}, new.{min})"),
    "max": _PartialAggregate("max({x})", "greatest(old.{max}, new.{max})"),
    "m2": _PartialAggregate("var_pop({x}) * count({x})", _MERGE_M2_SQL),
    "distinct": _PartialAggregate(None, _MERGE_SUM_SQL.format("{distinct}")),
}

_STATISTIC_FORMULAS = {
    "size": _StatisticFormula(["rows"], "{rows}"),
    "count": _StatisticFormula(["n"], "{n}"),
    "sum": _StatisticFormula(["sum"], "{sum}"),
    "min": _StatisticFormula(["min"], "{min}"),
    "max": _StatisticFormula(["max"], "{max}"),
    "mean": _StatisticFormula(["n", "sum"], "try_divide({sum}, {n})"),
    "var": _StatisticFormula(
        ["n", "sum", "m2", "min", "max"],
        "try_divide({m2}, {n} - 1) * int({min} < {max})",
    ),
    "nunique": _StatisticFormula(["distinct"], "coalesce({distinct}, 0)"),
}

_ROW_COUNT = ("", "rows")
_METADATA_COLUMNS = ("summary", "first_batch", "last_batch")


def _render_template(template: str, column: str) -> str:
    """Replace ``{x}`` with the input column and each partial aggregate name with its column."""
    return template.format(
        x=quote(column),
        **{part: quote(f"{part}_{column}") for part in _PARTIAL_AGGREGATES},
    )


class RunningRollup:
    """Per-key statistics, stored with the partial aggregates needed for incremental updates.

    A merge writes only the keys in its batch and gives the same result as a full recompute.
    Distinct counts are exact: previously seen values are stored in a separate table, so a key's
    distinct values never have to fit in one row. ``derived`` maps additional column names to SQL
    expressions over the statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        stats: Sequence[Statistic],
        derived: Mapping[str, str] | None = None,
    ):
        unsupported = [
            stat.name
            for stat in stats
            if stat.segment or stat.function not in _STATISTIC_FORMULAS
        ]
        if unsupported:
            raise ValueError(
                f"these statistics cannot be kept up to date: {unsupported}"
            )
        self._key = key
        self._wanted = stats
        self._derived = derived or {}
        required_parts = {
            (stat.column, part)
            for stat in stats
            for part in _STATISTIC_FORMULAS[stat.function].parts
        }
        self._parts = sorted({_ROW_COUNT, *required_parts})
        self._table = KeyedTable(spark, f"{folder}/features", [key])
        self._seen = {
            column: KeyedTable(spark, f"{folder}/seen_{column}", [key, column])
            for column, part in self._parts
            if part == "distinct"
        }

    def merge(self, df: DataFrame, label: str) -> None:
        """Merge a batch, skipping it if its label has already been committed."""
        if self._table.has(label):
            return
        with ExitStack() as stack:
            if self._seen:
                # Distinct counts also read the batch, so cache it to avoid recomputation.
                required_cols = {
                    self._key,
                    *(column for column, _ in self._parts if column),
                }
                df = stack.enter_context(
                    measured(df.select(*map(quote, sorted(required_cols))))
                )
            partials = self._summarise(df, label).withColumn("first_batch", lit(label))
            if self._table.version:
                partials = self._add_stored(stack.enter_context(measured(partials)))
            self._table.upsert(self._finish(partials, label), label)

    def read(self, *, with_outcome: bool = False) -> DataFrame:
        """Read the statistics. ``outcome`` shows if the last batch inserted, updated or kept a row."""
        df = self._table.read()
        if with_outcome:
            latest_label = text_literal(self._table.latest.label)
            outcome_sql = f"""CASE {latest_label}
                WHEN first_batch THEN 'inserted' WHEN last_batch THEN 'updated' ELSE 'kept'
            END"""
            df = df.withColumn("outcome", expr(outcome_sql))
        return df.drop(*_METADATA_COLUMNS)

    def _summarise(self, df: DataFrame, label: str) -> DataFrame:
        agg_exprs = [
            expr(
                _render_template(
                    f"{_PARTIAL_AGGREGATES[part].of_rows} AS {{{part}}}", column
                )
            )
            for column, part in self._parts
            if _PARTIAL_AGGREGATES[part].of_rows
        ]
        partials = df.groupBy(self._key).agg(*agg_exprs)
        for column in self._seen:
            count = expr(_render_template("count(1) AS {distinct}", column))
            new_counts = (
                self._record_new_values(df, column, label).groupBy(self._key).agg(count)
            )
            partials = partials.join(new_counts, self._key, "left")
        return partials

    def _record_new_values(self, df: DataFrame, column: str, label: str) -> DataFrame:
        """Store and return the (key, value) pairs first seen in this batch.

        They are committed under the batch label, so a retry after a failure returns the same pairs.
        """
        seen_table = self._seen[column]
        pairs = df.select(self._key, quote(column)).dropna().distinct()
        with ExitStack() as stack:
            if seen_table.version:
                pairs = stack.enter_context(measured(pairs))
                pairs = pairs.join(
                    seen_table.read(only=pairs), seen_table.key, "left_anti"
                )
            seen_table.upsert(pairs, label)
        return seen_table.written_under(label)

    def _add_stored(self, partials: DataFrame) -> DataFrame:
        existing = self._table.read(only=partials.select(self._key))
        old_partials = existing.select(self._key, "first_batch", "summary.*").alias(
            "old"
        )
        merge_exprs = [
            _render_template(
                f"{_PARTIAL_AGGREGATES[part].merged} AS {{{part}}}", column
            )
            for column, part in self._parts
        ]
        first_batch_sql = "coalesce(old.first_batch, new.first_batch) AS first_batch"
        joined = partials.alias("new").join(old_partials, self._key, "left")
        return joined.selectExpr(self._key, first_batch_sql, *merge_exprs)

    def _finish(self, partials: DataFrame, label: str) -> DataFrame:
        stat_exprs = [
            f"{_render_template(_STATISTIC_FORMULAS[stat.function].value, stat.column)} AS {quote(stat.name)}"
            for stat in self._wanted
        ]
        derived_exprs = [
            f"{sql} AS {quote(name)}" for name, sql in self._derived.items()
        ]
        parts_sql = ", ".join(
            _render_template(f"{{{part}}}", column) for column, part in self._parts
        )
        return partials.selectExpr(
            self._key,
            *stat_exprs,
            *derived_exprs,
            f"struct({parts_sql}) AS summary",
            "first_batch",
            f"{text_literal(label)} AS last_batch",
        )
