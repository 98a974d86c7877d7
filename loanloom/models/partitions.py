"""Partition sizing for training data.

MLlib preserves its input partitioning. Each partition is cached as one block and sends a
histogram of every feature for every tree node. Oversized partitions therefore do not fit in
memory, while for undersized ones the histograms cost more than the rows.
"""

import math

from pyspark.sql import SparkSession

_FEWEST_CELLS = 2_000_000
_MOST_CELLS = 16_000_000


def choose_num_partitions(
    spark: SparkSession, n_cells: int, fits_side_by_side: int = 1
) -> int:
    """Return the lowest partition count that bounds their size and uses a fit's share of cores."""
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / fits_side_by_side)
    useful_parallelism = min(cores_per_fit, math.ceil(n_cells / _FEWEST_CELLS))
    return max(1, useful_parallelism, math.ceil(n_cells / _MOST_CELLS))
