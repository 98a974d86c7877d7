"""Row-wise statistics across columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql_text import quote

_KURTOSIS_SQL = """CASE
    WHEN _n < 4 THEN NULL
    WHEN _all_equal THEN 0D
    ELSE (_n - 1) / (_n - 2) / (_n - 3) * (_n * (_n + 1) * _m4 / (_m2 * _m2) - 3 * (_n - 1))
END"""


def _build_sum_expr(term_template: str, columns: Sequence[str]) -> str:
    return (
        "("
        + (" + ".join(term_template.format(quote(name)) for name in columns) or "0")
        + ")"
    )


def row_sum(columns: Sequence[str], *, skip_nulls: bool) -> Column:
    """Return the row-wise sum of ``columns``. Nulls propagate unless ``skip_nulls`` is set."""
    return expr(_build_sum_expr("coalesce({}, 0)" if skip_nulls else "{}", columns))


def with_row_kurtosis(
    df: DataFrame, output_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add the bias-corrected sample excess kurtosis of each row's non-null values.

    The result is null for fewer than four values and 0 if they are all equal. Spark's built-in
    ``kurtosis`` aggregates over rows and is not bias-corrected. The mean is computed in a separate
    projection, so the central moments are numerically stable and use only codegen arithmetic.
    """
    values_sql = ", ".join([*map(quote, columns), "double(NULL)", "double(NULL)"])
    count_sql = _build_sum_expr("double({} IS NOT NULL)", columns)
    base_stats = {
        "_n": count_sql,
        "_mean": f"{_build_sum_expr('coalesce({}, 0D)', columns)} / greatest({count_sql}, 1)",
        "_all_equal": f"least({values_sql}) = greatest({values_sql})",
    }
    squared_dev = "({0} - _mean) * ({0} - _mean)"
    moments = {
        "_m2": _build_sum_expr(f"coalesce({squared_dev}, 0D)", columns),
        "_m4": _build_sum_expr(
            f"coalesce(({squared_dev}) * ({squared_dev}), 0D)", columns
        ),
    }
    for projection in (base_stats, moments, {output_col: _KURTOSIS_SQL}):
        df = df.withColumns({column: expr(sql) for column, sql in projection.items()})
    return df.drop(*base_stats, *moments)
