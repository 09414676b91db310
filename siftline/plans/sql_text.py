"""Equivalent DuckDB SQL for the queries, used to verify their results independently.

Each query's SQL is stored next to its module as ``<query name>.sql`` and reads the tables as views.
An ``-- include: name`` directive expands to the common table expressions in ``shared/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql").rstrip()

    return re.sub(
        r"^-- include: (\w+)",
        resolve_include,
        path.read_text(encoding="utf-8"),
        flags=re.MULTILINE,
    )


def load_equivalent_sql(query: Callable) -> str | None:
    """Return the query's equivalent SQL, or None if it has no SQL file.

    Queries that depend on model fitting, sketches, random sampling or the current time have no SQL file.
    """
    path = Path(inspect.getfile(inspect.unwrap(query))).with_name(
        f"{query.__name__}.sql"
    )
    return _expand_includes(path) if path.exists() else None
