"""Running totals over groups that are too large for one task.

A plain window sends a whole group to one task. Here rows are range-partitioned into buckets of
similar size, windows run within buckets, and only one row per bucket is combined across a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, isnull, lit, spark_partition_id

from loanloom.operators.combine import union_tables
from loanloom.storage.tables import materialize

RANGE_BUCKET = "_slice"

_IS_OFFSET_ROW = "_opening"


def with_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Add :data:`RANGE_BUCKET`, an ID that is non-decreasing along ``order_by`` within a group.

    Tied rows share a bucket, so aggregate ties into one row first. Range boundaries are resampled
    on every action; materialize the result before reusing it.
    """
    return df.repartitionByRange(*keys, order_by).withColumn(
        RANGE_BUCKET, spark_partition_id()
    )


def cumulative_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window spanning from a group's first row to the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group's ``<column>_total``.

    Each bucket gets a leading offset row that holds the sums of all preceding buckets.
    """
    bucketed_df = materialize(with_range_buckets(df, keys, order_by))
    bucket_keys = [*keys, RANGE_BUCKET]
    cross_bucket_window = cumulative_window(keys, RANGE_BUCKET)
    group_window = Window.partitionBy(*keys)
    bucket_window = cumulative_window(bucket_keys, desc(_IS_OFFSET_ROW), order_by)
    offsets = {_IS_OFFSET_ROW: lit(True)}
    running_totals = {}
    for name in columns:
        offsets[f"{name}_total"] = F.sum(name).over(group_window)
        offsets[name] = F.sum(name).over(cross_bucket_window) - col(name)
        running_totals[f"{name}_total"] = first(f"{name}_total").over(bucket_window)
        running_totals[f"{name}_so_far"] = F.sum(name).over(bucket_window)
    sums_df = bucketed_df.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    totals_df = union_tables([bucketed_df, sums_df.withColumns(offsets)]).withColumns(
        running_totals
    )
    return totals_df.filter(isnull(_IS_OFFSET_ROW)).drop(RANGE_BUCKET, _IS_OFFSET_ROW)
