"""Incrementally updated category shares."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from loanloom.operators.shares import compute_category_shares
from loanloom.storage.tables import measured
from loanloom.storage.versioned import KeyedTable


class RunningShares:
    """Shares stored as one row per key and category, so new categories need no schema change."""

    def __init__(self, spark: SparkSession, folder: str, key: str, category_col: str):
        self._key = key
        self._category = category_col
        self._table = KeyedTable(spark, folder, [key, category_col])

    def merge(self, df: DataFrame, label: str) -> None:
        """Merge a batch, once per label, and recompute all shares for the keys it contains."""
        if self._table.has(label):
            return
        counts = df.groupBy(self._key, self._category).agg(count("*").alias("n_rows"))
        with ExitStack() as stack:
            if self._table.version:
                counts = stack.enter_context(measured(counts))
                existing = self._table.read(only=counts.select(self._key))
                counts = counts.unionByName(existing.drop("share"))
            shares = compute_category_shares(
                counts, [self._key], self._category, weight="n_rows"
            )
            self._table.upsert(shares, label)

    def read(self) -> DataFrame:
        return self._table.read()
