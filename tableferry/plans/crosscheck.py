"""Reference DuckDB SQL for cross-checking queries that have exact results.

Each query's SQL is in a ``.sql`` file of the same name next to its code, and references the input
tables by name. ``{{name}}`` includes another file as a subquery, and ``{{name(table)}}`` also
substitutes ``table`` for that file's ``$input``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def get_crosscheck_sql(name: str) -> str | None:
    """Return the expanded SQL for a query, or None if it has no exact SQL equivalent."""
    return _read_sql_template(name) if any(_PACKAGE_DIR.rglob(f"{name}.sql")) else None


def expand_sql(template: str) -> str:
    """Replace each ``{{...}}`` include with the referenced SQL file as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_read_sql_template(*match.groups())})", template
    )


def _read_sql_template(name: str, table: str | None = None) -> str:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8").replace("$input", table or ""))
