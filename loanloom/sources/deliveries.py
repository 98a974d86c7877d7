"""Validation of raw delivery lines.

A delivery is a table of ``line_id``, ``file_name`` and ``line_text``, one CSV record per line.
Lines are validated independently, so a malformed line never fails the job and a large file does
not cause data skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when
from pyspark.sql.types import StringType, StructType

from loanloom.functions.csv_fields import parse_field, split_record
from loanloom.functions.sql_text import array_literal, quote, text_literal
from loanloom.operators.columns import POSITION, name_at_position
from loanloom.sources.schemas import APPLICANT_ID, CREDIT_ID, SCHEMAS

REJECTION_REASONS = ("bad_quotes", "field_count", "bad_number", "missing_key")
OUTCOMES = ("skipped", "accepted", *REJECTION_REASONS)

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_WIDENING_TYPES = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class RecordLayout:
    """The expected schema of a record and its required (non-null) fields."""

    schema: StructType
    required: Sequence[str]


BUREAU_LAYOUT = RecordLayout(SCHEMAS["bureau"], required=(CREDIT_ID, APPLICANT_ID))


def _split_fields(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    header_prefix = text_literal(layout.schema.names[0].upper())
    return lines_df.selectExpr(
        "line_id",
        "file_name",
        "line_text",
        f"coalesce(line_text, '') = '' OR startswith(line_text, {header_prefix}) AS skipped",
        f"{split_record('line_text')} AS fields",
    )


def validate_lines(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each line into typed fields and assign it an ``outcome`` from :data:`OUTCOMES`.

    Empty lines and headers are skipped. A rejected line gets the first reason that applies.
    """
    parse_exprs, parse_error_conditions = [], []
    for index, field in enumerate(layout.schema):
        raw_expr = f"get(fields, {index})"
        quoted_name = quote(field.name)
        parse_exprs.append(
            f"{parse_field(raw_expr, field.dataType.simpleString())} AS {quoted_name}"
        )
        if field.dataType != StringType():
            parse_error_conditions.append(
                f"({quoted_name} IS NULL AND {raw_expr} != '')"
            )
    missing_key_conditions = [f"{quote(name)} IS NULL" for name in layout.required]
    outcome_expr = f"""CASE
        WHEN skipped THEN 'skipped'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN size(fields) != {len(layout.schema)} THEN 'field_count'
        WHEN {" OR ".join(parse_error_conditions) or "false"} THEN 'bad_number'
        WHEN {" OR ".join(missing_key_conditions) or "false"} THEN 'missing_key'
        ELSE 'accepted'
    END"""
    parsed_df = _split_fields(lines_df, layout).selectExpr("*", *parse_exprs)
    return parsed_df.withColumn("outcome", expr(outcome_expr)).drop("skipped", "fields")


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("outcome = 'accepted'").drop("line_text", "outcome")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, raw text and rejection reason."""
    rejected_df = validated_df.filter(col("outcome").isin(*REJECTION_REASONS))
    return rejected_df.selectExpr(
        "line_id", "file_name", "line_text", "outcome AS reason"
    )


def build_load_report(validated_df: DataFrame) -> DataFrame:
    """Return line counts by outcome and the first rejected line ID for each file."""
    outcome = col("outcome")
    return validated_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(count_if(outcome == name).alias(f"n_{name}") for name in OUTCOMES),
        F.min(when(outcome.isin(*REJECTION_REASONS), col("line_id"))).alias(
            "first_rejected_line_id"
        ),
    )


def infer_types(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Infer the narrowest type per file and column from records with the expected field count."""
    valid_fields_expr = (
        f"IF(NOT skipped AND size(fields) = {len(layout.schema)}, fields, NULL)"
    )
    when_clauses = " ".join(
        f"WHEN {parse_field('field', type_name)} IS NOT NULL THEN {type_rank}"
        for type_rank, type_name in enumerate(_WIDENING_TYPES)
    )
    return (
        _split_fields(lines_df, layout)
        .selectExpr(
            "file_name", f"posexplode({valid_fields_expr}) AS ({POSITION}, field)"
        )
        .selectExpr("file_name", POSITION, f"CASE {when_clauses} END AS width")
        .groupBy("file_name", POSITION)
        .agg(count("width").alias("n_values"), F.max("width").alias("width"))
        .select(
            "file_name",
            name_at_position(layout.schema.names).alias("column_name"),
            "n_values",
            expr(
                f"coalesce({array_literal(_WIDENING_TYPES, 'string')}[width], 'string')"
            ).alias("inferred_type"),
        )
    )
