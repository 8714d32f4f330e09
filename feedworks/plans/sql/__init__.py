"""Independent DuckDB reference queries over the snapshot tables. Tests compare each plan's output with its query.

Each file is named after its plan. It may reference the CTEs in ``shared/`` by name, and those may reference each other.
Timestamps are returned in UTC, so results do not depend on the session time zone.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_plan_sql(plan: str) -> str:
    """Return a plan's SQL as a single statement that depends only on the snapshot tables."""
    return prepend_shared_ctes((_SQL_DIR / f"{plan}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query references, in dependency order."""
    shared_sql = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_sql and name not in ctes:
                add_dependencies(shared_sql[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{shared_sql[name]})"

    add_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )
