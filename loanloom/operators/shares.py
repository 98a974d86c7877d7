"""Category distributions in long format, so levels need not be known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def compute_category_shares(
    df: DataFrame,
    group_columns: Sequence[str],
    category_column: str,
    weight: str | None = None,
) -> DataFrame:
    """Return ``n_rows`` and ``share`` per group and category, including the null category.

    Rows are weighted by the ``weight`` column if given. The window for group totals runs after
    aggregation, so each window partition has one row per level regardless of group size.
    """
    row_count = F.sum(weight) if weight else count("*")
    counts_df = df.groupBy(*group_columns, category_column).agg(
        row_count.alias("n_rows")
    )
    group_total = F.sum("n_rows").over(Window.partitionBy(*group_columns))
    return counts_df.withColumn("share", col("n_rows") / group_total)
