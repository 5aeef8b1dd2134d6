"""Reference definitions of the job results, in plain DuckDB SQL over the raw tables.

The queries in ``sql/`` define each job's output as directly as possible, without regard to
performance. They serve as documentation, and the tests validate each job against its definition.
A query may select from other definitions by file name, declaring these dependencies on a line that
starts with '-- uses:'.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates and fitted models have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load the definition ``name`` as a self-contained query."""
    return with_definitions(f"-- uses: {name}\nSELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for name in line.split(", "):
                if name not in dependencies:
                    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                    collect_dependencies(sql)
                    dependencies[name] = sql

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
