"""Reference SQL for validating query results with DuckDB on small datasets.

Each query's reference SQL is ``sql/<name>.sql`` in its package and refers to the raw tables by name. ``@name``
inlines another file in parentheses, and ``@name(x)`` also substitutes ``x`` for that file's ``$1``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\((\w+)\))?")


@cache
def twin_files() -> dict[str, Path]:
    """Return the paths of the package's reference SQL files, keyed by name."""
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str, argument: str = "") -> str:
    """Load a SQL file, substituting ``argument`` for ``$1`` and expanding its includes."""
    return expand_includes(
        twin_files()[name].read_text(encoding="utf-8").replace("$1", argument)
    )


def expand_includes(sql: str) -> str:
    """Recursively expand the includes in a SQL string."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1], match[2] or '')})", sql
    )
