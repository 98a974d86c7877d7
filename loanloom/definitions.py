"""Reference SQL queries that define the expected job output.

Each ``.sql`` file is stored next to its job and targets DuckDB, using views named after the source
tables. The queries share no code with the jobs, so they validate the results independently.
A ``${name}`` placeholder references another query.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named query, recursively inlining its dependencies as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
