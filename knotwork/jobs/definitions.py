"""Reference DuckDB SQL defining a job's expected output with default settings.

Each `<name>.sql` file is stored next to the job's code. It is written for clarity rather than scale, and tests compare
the job's output against it. A `{{other}}` placeholder expands to the contents of `other.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Jobs with approximate or implementation-defined results do not."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the reference SQL as a single statement over views named after the exported tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])}\n)", sql)
