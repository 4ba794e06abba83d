"""Reference implementations of the jobs in plain DuckDB SQL, which the tests compare job results against.

Each query is stored next to its job as ``<job>.sql``. Queries read the input tables by name and favor clarity over
scalability. Files with a leading underscore are shared CTEs. A ``-- uses: a, b as c`` directive includes other files
as CTEs: ``a`` under its own name, and ``b`` in place of ``c``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return sorted(name for name in _files() if not name.startswith("_"))


def build_job_sql(job: str) -> str:
    """Build a self-contained query for the job, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, name: str) -> None:
        if name in ctes:
            return
        sql = _files()[file_stem].read_text(encoding="utf-8")
        for directive in _USES_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                dependency_stem, _, alias = dependency.partition(" as ")
                add_cte(dependency_stem, alias or dependency_stem)
        ctes[name] = sql

    add_cte(job, job)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM {job}"
    )
