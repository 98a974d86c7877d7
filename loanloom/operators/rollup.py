"""Aggregate to one row per key from a list of statistics.

Overall statistics, segment statistics and category shares all run in one aggregation: one scan
and one shuffle. Every statistic uses map-side partial aggregation, so a skewed key with a third
of the rows shuffles no more data than any other key.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql_text import quote, text_literal

# {x} is the input column and {only} is the segment's FILTER clause. Null inputs are ignored, and
# results left undefined by infinite inputs are null rather than NaN.
_AGGREGATES = {
    "min": "min({x}) {only}",
    "max": "max({x}) {only}",
    "mean": "nanvl(avg({x}) {only}, NULL)",
    "sum": "sum({x}) {only}",
    "sum_or_zero": "sum(coalesce({x}, 0)) {only}",
    "var": "nanvl(var_samp({x}) {only}, NULL) * int(min({x}) {only} < max({x}) {only})",
    "nunique": "count(DISTINCT {x}) {only}",
    "count": "count({x}) {only}",
    "size": "count(1) {only}",
    "share": "count(1) {only} / count(1)",
}

AggregationSpec = Mapping[str, Sequence[str]]


class Segment(NamedTuple):
    """A filter for rows where ``column`` equals ``level``, using null-safe equality."""

    column: str
    level: str | None

    @property
    def condition(self) -> str:
        return f"{quote(self.column)} <=> {text_literal(self.level)}"


@dataclass(frozen=True)
class Statistic:
    """One aggregate output column. ``size`` and ``share`` count rows and need no input column."""

    name: str
    function: str
    column: str = ""
    segment: Segment | None = None

    def __post_init__(self):
        if self.function not in _AGGREGATES:
            raise ValueError(
                f"unknown statistic {self.function!r}; use {sorted(_AGGREGATES)}"
            )

    @property
    def sql(self) -> str:
        filter_sql = f"FILTER (WHERE {self.segment.condition})" if self.segment else ""
        aggregate_sql = _AGGREGATES[self.function].format(
            x=quote(self.column), only=filter_sql
        )
        return f"{aggregate_sql} AS {quote(self.name)}"


def build_statistics(
    spec: AggregationSpec,
    prefix: str = "",
    *,
    segment: Segment | None = None,
    zero_sums: bool = False,
) -> list[Statistic]:
    """Expand ``{column: [function, ...]}`` into statistics named ``<prefix><column>_<function>``.

    If ``zero_sums`` is set, an all-null input sums to 0. A sum over zero rows is always null.
    """
    return [
        Statistic(
            f"{prefix}{column}_{function}",
            "sum_or_zero" if zero_sums and function == "sum" else function,
            column,
            segment,
        )
        for column, functions in spec.items()
        for function in functions
    ]


def rename_statistics(
    statistics: Iterable[Statistic], **new_names: str
) -> list[Statistic]:
    return [
        replace(statistic, name=new_names.get(statistic.name, statistic.name))
        for statistic in statistics
    ]


def aggregate_by_key(
    df: DataFrame, key: str | Sequence[str], statistics: Iterable[Statistic]
) -> DataFrame:
    """Return one row per key with a column for each statistic."""
    key = [key] if isinstance(key, str) else key
    return df.groupBy(*key).agg(*(expr(statistic.sql) for statistic in statistics))


def unpivot_by_prefix(
    aggregated_df: DataFrame, key: str, spec: AggregationSpec, prefixes: Iterable[str]
) -> DataFrame:
    """Unpivot a spec's prefixed aggregate columns into one row per key and prefix."""
    names = [statistic.name for statistic in build_statistics(spec)]

    def build_struct_sql(prefix: str) -> str:
        fields_sql = ", ".join(
            f"{quote(prefix + name)} AS {quote(name)}" for name in names
        )
        return f"struct({text_literal(prefix)} AS prefix, {fields_sql})"

    return aggregated_df.selectExpr(
        key, f"inline(array({', '.join(map(build_struct_sql, prefixes))}))"
    )
