"""Reference DuckDB SQL for each query, used to validate results against a second engine.

Statements are stored in the ``sql`` directory of the query's package. They expect each input table to be
registered as a view of the same name. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_SUBQUERY = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a SQL definition."""
    return name in _find_sql_files()


def sql_definition(name: str) -> str:
    """Return the SQL for the query ``name`` with all subquery placeholders expanded."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _SUBQUERY.sub(lambda match: f"(\n{sql_definition(match[1])})", template)
