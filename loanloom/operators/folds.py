"""Cross-validation folds, numbered from 1."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from loanloom.functions.sql_text import array_literal, quote

FOLD = "fold"

N_FOLDS = 5
TRAINING_SEED = 10
SEARCH_SEED = 210

_BUCKETS_PER_PARTITION = 4


class FoldConfig(NamedTuple):
    """Settings for assigning labelled rows to folds."""

    n_folds: int = N_FOLDS
    seed: int = TRAINING_SEED
    stratified: bool = False


def with_shuffled_folds(
    df: DataFrame, key: str, label: str, fold_config: FoldConfig
) -> DataFrame:
    """Randomly assign rows with unique keys to folds whose sizes differ by at most one.

    With stratification, the same holds within each class of the 0/1 label. Unlabelled rows get
    a null fold.

    Rows are ordered by a seeded hash of the key and assigned round-robin, so folds depend on
    neither row order nor partitioning. Rows are numbered within buckets of the hash's leading
    bits; only the bucket sizes, a few per shuffle partition, are collected to the driver.
    """
    n_folds, seed, stratified = fold_config
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (n_partitions * _BUCKETS_PER_PARTITION).bit_length()
    # Unlabelled rows form the last stratum so they do not affect the round-robin assignment.
    stratum = f"coalesce(int({quote(label)} = 1) * {int(stratified)}, 2)"
    bucket = f"int(shiftright(_draw, {64 - bits})) + {2 ** (bits - 1)} + {stratum} * {2**bits}"
    # Cast to bigint because equal values of different integer types hash differently.
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    hash_key = col(key).cast("bigint") if is_integer else col(key)
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), hash_key))
    hashed_df = hashed_df.withColumn("_bucket", expr(bucket))

    bucket_sizes = dict(hashed_df.groupBy("_bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(i, 0) for i in range(2 * 2**bits - 1)), initial=0
    )
    offset = (
        f"get({array_literal([count % n_folds for count in offsets], 'int')}, _bucket)"
    )
    row_number = (
        f"row_number() OVER (PARTITION BY _bucket ORDER BY _draw, {quote(key)})"
    )
    fold = expr(f"({offset} + {row_number} - 1) % {n_folds:d} + 1")
    return hashed_df.withColumn(FOLD, fold).drop("_draw", "_bucket")


def with_modulo_folds(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Assign folds by key modulo ``n_folds``: shuffle-free and stable as the table grows."""
    return df.withColumn(FOLD, expr(f"int(pmod({quote(key)}, {n_folds:d})) + 1"))


def average_probability(scores_df: DataFrame, *keys: str) -> DataFrame:
    """Return the unweighted mean ``probability`` across fold models for each key."""
    return scores_df.groupBy(*keys).agg(avg("probability").alias("probability"))
