"""DuckDB reference implementations of the queries, used to compute expected results in tests.

Each `.sql` file is one SELECT named for what it computes. It may reference other files by name,
like views; `build_statement` prepends those as CTEs. The statements favour clarity over
performance, and share no logic with the Spark jobs.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def exists(name: str) -> bool:
    return (_FOLDER / f"{name}.sql").is_file()


def resolve_steps(name: str) -> dict[str, str]:
    """Return the named SELECT and its transitive dependencies, in topological order."""
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for source in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)):
        if source not in dependencies and exists(source):
            dependencies |= resolve_steps(source)
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named SELECT, with its dependencies as CTEs."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in resolve_steps(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
