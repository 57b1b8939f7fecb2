"""Reference SQL implementations of the jobs, for DuckDB.

Each ``sql/<name>.sql`` next to a job defines its expected output as simply as possible, ignoring
scalability. Tests compare the Spark results against them. ``${other}`` includes another file.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for the job."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load a reference query as a single statement over the input tables."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` with the contents of that SQL file."""
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_sql(match[1])}", sql)
