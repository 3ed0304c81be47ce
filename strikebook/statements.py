"""Reference SQL implementations of the queries, in DuckDB's dialect, for validating results without Spark.

Each statement is a `.sql` file next to the corresponding code and reads the input tables as views.
Within a file, `$name` expands to the contents of `name.sql`, wrapped in parentheses.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a reference SQL statement."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the SQL statement `name`, recursively expanding references to other statements."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
