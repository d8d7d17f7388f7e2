"""Reference DuckDB SQL for the queries, written for clarity and used to verify the Spark plans.

Each statement is a `.sql` file next to its query. A `-- uses: a, b` line declares dependencies on other
statements, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in _PACKAGE_DIR.rglob("*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a statement with its dependencies as CTEs. The input tables must exist as views of the same name."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _load_statements()[cte_name]
        for line in _USES_PATTERN.findall(statement):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, statement)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
