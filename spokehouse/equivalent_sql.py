"""Single-node reference implementations of the queries in DuckDB SQL, used for testing.

A query's SQL is stored in ``sql/<query>.sql`` in its package and expects the dataset's tables as views. ``$name`` is a
placeholder for the subquery in ``sources/sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or ``None`` if it has no exact SQL equivalent."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        expand_shared_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_shared_subqueries(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with its shared subquery."""

    def load_subquery(match: re.Match) -> str:
        sql_file = files("spokehouse.sources") / "sql" / "shared" / f"{match[1]}.sql"
        return f"(\n{expand_shared_subqueries(sql_file.read_text(encoding='utf-8'))})"

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
