"""Helpers for building safely escaped SQL fragments.

Plans with hundreds of columns are built from SQL expressions: each takes a single JVM call,
whereas the same expression built from ``Column`` operators takes dozens.
"""

import json
import re
from collections.abc import Iterable, Sequence

_SAFE_LITERAL_PATTERN = re.compile(r'[\w .,:"\[\]+-]*', re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str | None) -> str:
    """Return a string literal, hex-encoding unsafe text so parser settings cannot alter it."""
    if text is None:
        return "CAST(NULL AS STRING)"
    if _SAFE_LITERAL_PATTERN.fullmatch(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    """Return a full-precision double literal."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def is_finite(expression: str) -> str:
    """Return a predicate that is null for null, false for infinity or NaN, and true otherwise."""
    return f"(abs({expression}) < double('inf'))"


def array_literal(values: Sequence, element_type: str) -> str:
    """Return an array literal that is parsed once, during plan optimisation."""
    return (
        f"from_json({text_literal(json.dumps(list(values)))}, 'array<{element_type}>')"
    )


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Return an array expression with each element cast to ``element_type``."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return (
        f"array({elements})" if elements else f"CAST(array() AS array<{element_type}>)"
    )
