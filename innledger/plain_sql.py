"""Load a job's reference DuckDB query, stored next to the job as ``<job>.sql``.

These queries are written for clarity, not for scale. The tests compare each job against its query.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from importlib.resources import files
from string import Template


def get_plain_sql(job: Callable) -> str | None:
    """Return the query for ``job`` with default parameters, or None if it has no SQL equivalent.

    Jobs that use the current time have a ``$now`` placeholder, filled by ``partial(job, now=...)``.
    """
    job, bound_kwargs = (
        (job.func, job.keywords) if isinstance(job, partial) else (job, {})
    )
    sql_file = (
        files(job.__module__.rpartition(".")[0] or __package__) / f"{job.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    return Template(sql_file.read_text(encoding="utf-8")).safe_substitute(bound_kwargs)
