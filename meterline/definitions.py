"""Reference SQL definitions of the queries.

A query that can be expressed exactly in SQL has a `<query>.sql` file next to its module. The files target
DuckDB, favour clarity over speed, and build on the common table expressions in `operators/prepared_rows.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL, which reads views named after the raw tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_common_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_common_ctes(statement: str) -> str:
    """Prepend the shared common table expressions to a SQL statement."""
    ctes = (files("meterline.operators") / "prepared_rows.sql").read_text(
        encoding="utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{statement}\n)"
