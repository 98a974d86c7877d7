"""SQL expressions for strict validation of CSV records and their numeric fields.

Spark's CSV reader and casts accept stray quotes, padding and literals such as ``NaN``. External
files are validated more strictly so that malformed records are reported instead of loaded.
The patterns use possessive quantifiers for all repetition, keeping matching linear on long lines.
"""

from loanloom.functions.sql_text import is_finite, text_literal

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_BARE_CONTENT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_BARE_CONTENT})'

_RECORD = text_literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_FIELD_CONTENT = text_literal(f'"?((?<="){_QUOTED_CONTENT}|{_BARE_CONTENT})"?,')
_INTEGER = text_literal(r"\A-?[0-9]++\z")
_DECIMAL = text_literal(r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z")


def split_record(line: str) -> str:
    """Build SQL that splits a CSV line into fields and strips their enclosing quotes.

    Malformed quoting yields null. A valid field either has no double quotes or is fully enclosed
    in them, with embedded quotes escaped by doubling.
    """
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_RECORD} THEN regexp_extract_all({line} || ',', {_FIELD_CONTENT})
    END"""


def parse_field(field: str, data_type: str) -> str:
    """Build SQL to parse a :func:`split_record` field as ``data_type``; null if empty or invalid."""
    if data_type == "string":
        return f"""IF({field} = '', NULL, replace({field}, '""', '"'))"""
    if data_type in ("int", "bigint"):
        return f"IF({field} RLIKE {_INTEGER}, try_cast({field} AS {data_type}), NULL)"
    if data_type == "double":
        cast_expr = f"try_cast({field} AS double)"
        return f"IF({field} RLIKE {_DECIMAL} AND {is_finite(cast_expr)}, {cast_expr}, NULL)"
    raise ValueError(f"CSV records cannot hold the type {data_type}")
