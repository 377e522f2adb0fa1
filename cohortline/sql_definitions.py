"""Reference SQL definitions of the expected query results.

Each package keeps its definitions in its `sql` directory, in the DuckDB dialect. They favor
clarity over scalability, and the tests compare the Spark jobs against them. A statement declares
its dependencies in a `-- uses: a, b` line. A `{{name}}` placeholder instead inlines a definition as
a subquery, so that it reads any input tables the enclosing statement has redefined.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition called `name` exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named definition as a query that depends only on the input tables."""
    return with_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_definitions(statement: str) -> str:
    """Return `statement` with its direct and transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in (
            dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
        ):
            if dependency not in ctes:
                add_cte(dependency, _SQL_FILES[dependency].read_text(encoding="utf-8"))
        ctes[name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: f"({load_definition(match[1])})", sql
        )

    add_cte("answer", statement)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM answer"
