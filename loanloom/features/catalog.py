"""Map category levels to their encoded column names in the full profile."""

import json
import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.names import clean_name, deduplicate_names
from loanloom.operators.columns import string_columns
from loanloom.operators.encoding import fit_levels_by_table
from loanloom.operators.rollup import Segment, Statistic
from loanloom.storage import files
from loanloom.storage.tables import create_report_table

# Encoded column name template for each source, and the label used for the null level.
_NAME_PATTERNS = {
    "application": "{column}_{level}",
    "bureau": "bureau_balance_{column}_{level}_mean",
    "bureau_balance": "bureau_balance_{column}_{level}_mean_mean",
    "previous_application": "prev_app{column}_{level}_mean",
    "pos_cash_balance": "pop_cash{column}_{level}_mean",
    "installments_payments": "install_payment{column}_{level}_mean",
    "credit_card_balance": "credit_card_{column}_{level}_mean",
}
_NULL_LEVEL_NAME = "nan"


class LevelColumn(NamedTuple):
    """An indicator or share column and the category level it encodes."""

    source_name: str
    column_name: str
    category: str | None
    raw_name: str
    clean_name: str
    clashes: bool
    final_name: str


class Catalog:
    """A feature matrix's encoded columns. Each categorical column's levels are sorted, null last."""

    def __init__(self, entries: Iterable[LevelColumn]):
        self.entries = list(entries)

    @classmethod
    def learn(cls, sources: Mapping[str, DataFrame]) -> "Catalog":
        """Collect the levels of every string column in one job that reads only those columns."""
        return cls._of(
            [
                (source, column, level)
                for source, levels_by_column in fit_levels_by_table(sources).items()
                for column, levels in levels_by_column.items()
                for level in [*sorted(levels), None]
            ]
        )

    @classmethod
    def from_raw_names(
        cls, names: Iterable[str], sources: Mapping[str, DataFrame]
    ) -> "Catalog":
        """Build a catalog by parsing levels from raw column names, even if absent from the data.

        Only the source schemas are read. Other feature names are ignored, and the null level
        label is always parsed as null.
        """
        columns = [
            (source, c) for source, df in sources.items() for c in string_columns(df)
        ]
        columns.sort(key=lambda pair: -len(pair[1]))
        levels = []
        for name in sorted(set(names) - set(sources["application"].columns)):
            for source, column in columns:
                prefix, suffix = _format_raw_name(source, column, "\0").split("\0")
                if match := re.fullmatch(
                    f"(?s){re.escape(prefix)}(.*){re.escape(suffix)}", name
                ):
                    levels.append(
                        (
                            source,
                            column,
                            None if match[1] == _NULL_LEVEL_NAME else match[1],
                        )
                    )
                    break
        return cls._of(levels)

    @classmethod
    def _of(cls, levels: list[tuple[str, str, str | None]]) -> "Catalog":
        raw_names = [_format_raw_name(*level) for level in levels]
        clean_names = [clean_name(name) for name in raw_names]
        final_names = deduplicate_names(
            clean_names, [json.dumps(level) for level in levels]
        )
        return cls(
            LevelColumn(*level, raw, clean, final != clean, final)
            for level, raw, clean, final in zip(
                levels, raw_names, clean_names, final_names
            )
        )

    @property
    def names(self) -> set[str]:
        return {entry.final_name for entry in self.entries}

    def levels(self, source: str) -> dict[str, Segment]:
        """Return a source's category levels, keyed by encoded column name."""
        return {
            entry.final_name: Segment(entry.column_name, entry.category)
            for entry in self.entries
            if entry.source_name == source
        }

    def shares(self, source: str) -> list[Statistic]:
        """Return one statistic per level in ``source``: its share of the rows in each group."""
        levels = self.levels(source)
        return [
            Statistic(name, "share", segment=level) for name, level in levels.items()
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_report_table(
            spark,
            (entry._asdict() for entry in self.entries),
            "source_name string, column_name string, category string, "
            "raw_name string, clean_name string, clashes boolean, final_name string",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.publish_json(spark, path, [entry._asdict() for entry in self.entries])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Catalog":
        return cls(LevelColumn(**entry) for entry in files.read_json(spark, path))


def _format_raw_name(source: str, column: str, level: str | None) -> str:
    level_name = _NULL_LEVEL_NAME if level is None else level
    return _NAME_PATTERNS[source].format(column=column, level=level_name)
