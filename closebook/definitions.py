"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each definition is stored in the `sql` directory next to its job and is not optimized for speed.
Tests compare job output against them. Within a definition, `{name}` references another definition.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load the SQL definition called `name` and expand its references."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return expand_definitions(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL definition is named {name!r}")


def expand_definitions(sql: str) -> str:
    """Replace each `{name}` placeholder in `sql` with that definition as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
