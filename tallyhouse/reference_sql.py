"""Reference SQL for the jobs, used as documentation and to verify their results on DuckDB.

Each query lives in a ``sql`` directory next to its job and favours clear correctness over speed.
It reads source tables by name and lists the SQL files it depends on in ``-- uses:`` lines.
Timestamps are timezone-naive and in UTC.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
    )
    queries = {}
    for dependency in dependencies:
        queries |= _load_sql_with_dependencies(dependency)
    return queries | {name: sql}


def has_reference_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Some, such as estimates and model scores, cannot."""
    return name in _find_sql_files()


def reference_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
