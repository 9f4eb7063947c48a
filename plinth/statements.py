"""Reference implementations of the queries in DuckDB SQL.

Each package keeps these statements in its ``sql`` folder. They are written for clarity rather than
scale and deliberately use different approaches from the Spark code; the tests compare the results.
Within a statement, ``${name}`` expands to the text of another statement, and ``${name(a, b)}`` also
substitutes ``a`` and ``b`` for its ``$1`` and ``$2``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\$\{(\w+)(?:\(([^{}]*)\))?\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str, *arguments: str) -> str:
    """Return the fully expanded SQL for ``name``. It expects views named after the tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument)
    return expand_placeholders(sql)


def expand_placeholders(sql: str) -> str:
    """Replace each placeholder in ``sql`` with the statement it references."""

    def expand_match(match: re.Match) -> str:
        return "\n" + load_statement(
            match[1], *(match[2].split(", ") if match[2] else ())
        )

    return _PLACEHOLDER.sub(expand_match, sql)
