"""Reference implementations of the queries in plain DuckDB SQL, used by the tests.

Each file reads the input tables as views of the same name. A ``-- uses: a, b`` directive exposes
the results of other files as CTEs named after those files.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def load_sql(name: str) -> str:
    """Load a SQL file as a self-contained statement with its dependencies inlined."""
    return with_dependencies(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def with_dependencies(sql: str) -> str:
    """Prepend a statement's declared dependencies as CTEs."""
    dependencies = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{load_sql(name)}\n)" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM ({_USES_PATTERN.sub('', sql)}\n)"
