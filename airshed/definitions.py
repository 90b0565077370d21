"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in a ``sql`` directory next to the code it describes and favours clarity over speed. Tests
check every query against its definition. ``{{name}}`` includes another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the SQL for ``name`` with includes expanded. It expects views named after the input tables."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
