"""Reference DuckDB SQL for each job's output, run against views named after the input tables.

The queries favour clarity over performance and share no code with the Spark plans that the tests
compare them with. ``<job>.sql`` is stored next to its job, and each ``$name`` placeholder in it
expands to the contents of ``shared_sql/<name>.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return a job's fully expanded reference SQL, or ``None`` if it has no SQL equivalent."""
    sql_file = files(job.__module__) / f"{job.__name__}.sql"
    return (
        _expand_sql_fragments(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_sql_fragments(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        sql_file = files(__package__) / "shared_sql" / f"{match[1]}.sql"
        return _expand_sql_fragments(sql_file.read_text(encoding="utf-8"))

    return re.sub(r"\$([a-z_]+)", load_fragment, sql)
