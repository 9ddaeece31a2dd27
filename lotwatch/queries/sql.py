"""Reference DuckDB SQL for each query's expected result. Assumes a UTC session with one view per source table.

A file can include another: ``{{name}}`` expands to the contents of ``name.sql`` in parentheses, and
``{{name: argument}}`` also substitutes the argument for ``@input``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: ([^{}]+))?\}\}")


def load_sql(name: str) -> str:
    """Load the statement in ``name.sql`` and recursively expand its includes."""

    def expand_include(match: re.Match) -> str:
        return f"(\n{load_sql(match[1]).replace('@input', match[2] or '@input')})"

    return _INCLUDE_PATTERN.sub(
        expand_include, _SQL_FILES[name].read_text(encoding="utf-8")
    )
