"""Reference SQL for validating query results on a single machine.

The statements use the DuckDB dialect and are stored in the ``sql`` directory of the package that
defines the query. They favour clear correctness over performance. A ``{{name}}`` placeholder
expands to the text of the statement with that name.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_sql_definition(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded recursively."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"\n{get_sql_definition(match[1])}",
        path.read_text("utf-8"),
    )
