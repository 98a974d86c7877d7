"""Two-stage aggregation for queries with few groups and large partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id

SHARD = "_shard"

_N_SHARDS = 128


def with_shards(df: DataFrame) -> DataFrame:
    """Add a :data:`SHARD` salt column that is constant within each partition.

    Grouping by it adds no map-side cost but distributes sketch merging across many tasks.
    Otherwise, a single task would receive a sketch from every file.
    """
    return df.withColumn(SHARD, pmod(spark_partition_id(), lit(_N_SHARDS)))
