"""Tests for how training data is partitioned across tasks."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from loanloom.models import partitions
from loanloom.models.folded import FoldedMatrix
from loanloom.operators.folds import FoldConfig
from tests.support import values


@pytest.fixture(scope="module")
def rows(spark):
    columns = "id AS sk_id_curr", "int(id % 2) AS target", "double(id % 7) AS x"
    return spark.range(4000, numPartitions=1).selectExpr(*columns)


@pytest.fixture(scope="module")
def data(rows):
    return FoldedMatrix.store(rows, FoldConfig())


def count_rows_per_partition(df):
    return values(df.groupBy(spark_partition_id()).count(), "count")


def test_partition_size_is_bounded_for_fold_stored_in_few_files(data, monkeypatch):
    monkeypatch.setattr(partitions, "_MOST_CELLS", 200)
    with data.split(1) as split:
        sizes = count_rows_per_partition(split.training)
    assert sum(sizes) == 3200 and max(sizes) <= 200


def test_training_row_order_is_independent_of_input_partitioning(data, monkeypatch):
    monkeypatch.setattr(partitions, "_MOST_CELLS", 1000)
    repartitioned = replace(data, rows=data.rows.repartition(7))
    assert (
        repartitioned.labelled_vectors(1).collect()
        == data.labelled_vectors(1).collect()
    )


def test_concurrent_fits_share_cores(spark, data, monkeypatch):
    monkeypatch.setattr(partitions, "_FEWEST_CELLS", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert (
        len(count_rows_per_partition(data.labelled_vectors(1))),
        data.fits_at_once,
    ) == (3, 12)


def test_single_fit_uses_all_cores(spark, data, monkeypatch):
    monkeypatch.setattr(partitions, "_FEWEST_CELLS", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert len(count_rows_per_partition(data.for_one_fit().labelled_vectors(1))) == 12
