"""Assertion helpers and brute-force reference implementations shared across test modules."""

import math
import re
import shutil
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.definitions import load_sql_definition
from loanloom.sources.schemas import SCHEMAS
from loanloom.storage import files
from loanloom.storage.tables import create_report_table


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return create_report_table(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def make_source_df(
    spark: SparkSession, name: str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with a source table's schema. Omitted columns are null."""
    return create_report_table(spark, records, SCHEMAS[name].toDDL())


def overwrite_table(data_dir: Path, name: str, records: Iterable[dict]) -> None:
    """Overwrite a source table with the given records. Omitted columns are null."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name]))
    Path(data_dir, f"{name}.parquet").unlink()
    pq.write_table(table, Path(data_dir, f"{name}.parquet"))


def read_records(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def copy_tables(source_dir: str, target_dir: Path) -> Path:
    target_dir.mkdir()
    for name in SCHEMAS:
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), target_dir / f"{name}.parquet"
        )
    return target_dir


def values(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pandas()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, load_sql_definition(name))


def _is_close(actual, expected) -> bool:
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(record: dict) -> tuple:
    """Sort by integers and strings first so floating-point error does not change row order."""
    exact_values = [value for value in record.values() if isinstance(value, (int, str))]
    return repr(exact_values), [
        value for value in record.values() if isinstance(value, float)
    ]


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert actual.columns == expected.column_names
    actual_rows = sorted(actual.toArrow().to_pylist(), key=_sort_key)
    expected_rows = sorted(expected.to_pylist(), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in expected_row
            if not _is_close(actual_row[key], expected_row[key])
        }
        assert (
            not mismatches
        ), f"(actual, expected) in the row {list(expected_row.values())[:3]}: {mismatches}"


def assert_matches_reference(actual: DataFrame, data_dir: str, query_name: str) -> None:
    assert_same_rows(actual, run_reference_query(data_dir, query_name))


def pairwise_auc(labels: Iterable[float], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.array(list(labels), float)
    scores = np.array(list(scores), float)
    has_score = ~np.isnan(scores)
    positives = scores[has_score & (labels == 1), None]
    negatives = scores[has_score & (labels == 0)]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(pattern: str) -> Iterator[None]:
    """Crash a job after it writes its data, just before it publishes a matching commit marker."""
    original_publish = files.publish_json

    def publish_or_crash(spark, path, content):
        if re.search(pattern, path):
            raise Stopped(path)
        original_publish(spark, path, content)

    with mock.patch.object(files, "publish_json", publish_or_crash):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
