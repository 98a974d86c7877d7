"""A small logistic regression baseline with interpretable coefficients."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql_text import array_of, double_literal, quote
from loanloom.models.folded import FEATURES
from loanloom.models.learners import ElasticNetLogistic
from loanloom.operators.rollup import aggregate_by_key, build_statistics
from loanloom.sources.schemas import TARGET
from loanloom.storage.tables import create_report_table


def fit_standardised_coefficients(
    labelled_df: DataFrame, columns: Sequence[str], l1: float, l2: float
) -> DataFrame:
    """Fit an elastic net logistic regression to convergence on z-score standardised columns.

    Returns one row per ``feature`` with its ``centre`` (mean), ``spread`` (standard deviation) and
    ``coefficient``, plus a final row for the intercept. Nulls and constant columns scale to 0.
    """
    moments = aggregate_by_key(
        labelled_df, [], build_statistics(dict.fromkeys(columns, ["mean", "var"]))
    ).first()
    records, scaled_exprs = [], []
    for name in columns:
        mean = moments[f"{name}_mean"]
        variance = moments[f"{name}_var"]
        stddev = None if variance is None else variance**0.5
        records.append({"feature": name, "centre": mean, "spread": stddev})
        scaled_exprs.append(_z_score_expr(name, mean, stddev) if stddev else "0")

    vector = array_to_vector(expr(array_of(scaled_exprs, "double"))).alias(FEATURES)
    learner = ElasticNetLogistic(
        l1, l2, spread=None, max_iterations=1000, tolerance=1e-9
    )
    model = learner.fit(labelled_df.select(TARGET, vector))
    for record, coefficient in zip(records, model.coefficients.toArray()):
        record["coefficient"] = coefficient
    records.append({"feature": "intercept", "coefficient": model.intercept})
    schema_ddl = "feature string, centre double, spread double, coefficient double"
    return create_report_table(labelled_df.sparkSession, records, schema_ddl)


def _z_score_expr(column: str, mean: float, stddev: float) -> str:
    return f"coalesce(({quote(column)} - {double_literal(mean)}) / {double_literal(stddev)}, 0)"
