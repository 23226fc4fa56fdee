"""End-to-end jobs, one function per report or job, taking ``(spark, data_dir)``.

Beside the jobs, ``sql/`` holds for many of them a DuckDB statement over the
same tables that states what the job returns; the tests compare the two.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql(name: str) -> str | None:
    """The DuckDB statement stating the result of job ``name``, if one is kept."""
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an expected-result statement."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
