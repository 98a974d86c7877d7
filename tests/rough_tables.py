"""Copies of the source tables with edge-case values that their schemas allow.

All data quality issues here are synthetic and injected for testing.
"""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.sources.schemas import (
    APPLICANT_ID,
    CREDIT_ID,
    HISTORY_TABLES,
    NON_FEATURE_COLUMNS,
    SCHEMAS,
    TREE_TABLES,
)

N_FILES = 3

_NON_NULL_COLUMNS = {*NON_FEATURE_COLUMNS, *SCHEMAS["bureau_csv_lines"].names}
_ALWAYS_NULL = {"home_area", "goods_category", "amt_credit_sum_limit", "minimum_due"}
_NULL_IN_TRAINING = {"education", "home_age"}
_UNIQUE_ROW_TABLES = ("bureau", "previous_application")
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "NaN",
    "na-n",
    "it's",
    "`a`.b",
    "${x}",
    "{0}",
    "a\r\nb",
    "\\",
    "😀",
]


def _inject_edge_cases(table_name: str, row: dict, types: dict, rng: Random) -> dict:
    for column in row:
        if column in _NON_NULL_COLUMNS or table_name in TREE_TABLES:
            continue
        draw = rng.random()
        force_null = column in _NULL_IN_TRAINING and table_name == "application_train"
        if draw < 0.06 or column in _ALWAYS_NULL or force_null:
            row[column] = None
        elif draw < 0.12 and types[column] == pa.string():
            row[column] = rng.choice(_EDGE_CASE_STRINGS)
        elif draw < 0.12 and types[column] == pa.float64() and "score" not in column:
            row[column] = rng.choice([0.0, -0.0, -1.0, 365243.0])
    if APPLICANT_ID in row and row[APPLICANT_ID] % 7 == 0:
        row[APPLICANT_ID] = -row[APPLICANT_ID]
    return row


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the source tables with edge cases injected, splitting each across several files.

    Adds nulls outside the ID columns, all-null columns, signed zeros, negative IDs, duplicate
    rows, edge-case strings, and a skewed key that holds a third of the rows.
    """
    rng = Random(1)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        types = {field.name: field.type for field in table.schema}
        rows = [_inject_edge_cases(name, row, types, rng) for row in table.to_pylist()]
        if name in HISTORY_TABLES:
            key = APPLICANT_ID if APPLICANT_ID in types else CREDIT_ID
            for row in rows[::3]:
                row[key] = rows[0][key]
            if name not in _UNIQUE_ROW_TABLES:
                rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for file_index in range(N_FILES):
            part = pa.Table.from_pylist(rows[file_index::N_FILES], table.schema)
            pq.write_table(
                part, target_dir / f"{name}.parquet" / f"part-{file_index}.parquet"
            )


def write_minimal_tables(target_dir: Path) -> None:
    """Write two mostly null, non-defaulted training applications; all other tables are empty."""
    applicants = [
        {APPLICANT_ID: applicant_id, "target": 0, "code_gender": "F"}
        for applicant_id in (5, 10)
    ]
    applicants[0]["ext_score_2"] = 0.5
    for name, schema in SCHEMAS.items():
        rows = applicants if name == "application_train" else []
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, target_dir / f"{name}.parquet")
