"""DuckDB reference queries for validating job output on sample data.

Each statement is stored in a `.sql` file next to its job. It can read the input tables and
reference any other statement by its file name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def build_duckdb_sql(name: str) -> str:
    """Build the SQL for the named statement, with its dependencies prepended as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in _SQL_FILES and dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[cte_name] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
