"""DuckDB reference SQL for the queries, stored in each package's `sql` directory.

The statements are written for clarity, not for scale, and the tests compare the Spark jobs against them.
A `{{name}}` placeholder is replaced with the contents of `name.sql`.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the named SQL statement, expanding its includes recursively."""
    text = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"\n{load_sql(match[1])}", text)
