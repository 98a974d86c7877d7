"""Preprocessing to one finite number per column, by category indexing and imputation."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanloom.features.matrix import get_feature_names
from loanloom.functions.sql_text import array_literal, array_of, is_finite, quote
from loanloom.operators.columns import POSITION, VALUE, melt, numeric_columns
from loanloom.operators.encoding import Levels, fit_levels, level_index
from loanloom.storage import files

FillRule = Callable[[DataFrame, Sequence[str]], dict[str, float]]

# MLlib rejects infinities. Trees only compare values, so one beyond all real data is equivalent.
LARGE_SENTINEL = 1e300


def finite_means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, omitting columns that have none."""
    long_df = melt(rows, columns).filter(is_finite(VALUE))
    return {
        columns[index]: mean
        for index, mean in long_df.groupBy(POSITION).avg(VALUE).collect()
    }


def numeric_array_expr(names: Sequence[str], levels: Levels) -> str:
    """Build SQL for the columns as an array of doubles, encoding categories by level index."""
    exprs = (
        level_index(name, levels[name]) if name in levels else quote(name)
        for name in names
    )
    return array_of(exprs, "double")


def impute_expr(value_sql: str, fill_sql: str, *, keep_infinities: bool) -> str:
    """Build SQL that imputes nulls and infinities, or clips the latter if ``keep_infinities``."""
    if keep_infinities:
        fill_sql = f"coalesce(signum({value_sql}) * {LARGE_SENTINEL}, {fill_sql})"
    return f"IF({is_finite(value_sql)}, {value_sql}, {fill_sql})"


@dataclass(frozen=True)
class Preparation:
    """The feature order, category levels and fill values fitted on the training data."""

    names: list[str]
    levels: Levels
    fills: dict[str, float]

    @classmethod
    def learn(
        cls, train_df: DataFrame, fill_rule: FillRule = finite_means
    ) -> "Preparation":
        """Fit on all feature columns, excluding those that are entirely null."""
        features_df = train_df.select(*map(quote, get_feature_names(train_df)))
        levels = {
            name: values for name, values in fit_levels(features_df).items() if values
        }
        fills = fill_rule(features_df, numeric_columns(features_df))
        return cls(sorted([*levels, *fills]), levels, fills)

    def values(self) -> Column:
        """Return an array column with one finite value per feature."""
        raw_values = numeric_array_expr(self.names, self.levels)
        fills = array_literal(
            [self.fills.get(name, 0.0) for name in self.names], "double"
        )
        imputed = impute_expr("value", "fill", keep_infinities=False)
        return expr(f"zip_with({raw_values}, {fills}, (value, fill) -> {imputed})")

    def missing(self) -> Column:
        """Return an array of missing indicators: 1 where a feature is null, otherwise 0."""
        return expr(array_of((f"{quote(name)} IS NULL" for name in self.names), "int"))

    def save(self, spark: SparkSession, path: str) -> None:
        files.publish_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        return cls(**files.read_json(spark, path))
