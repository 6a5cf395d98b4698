"""DuckDB SQL reference implementations of the queries, used as an independent check and a readable specification.

Statements read each table through a view of the same name and use the default parameters. A ``{{name}}`` placeholder
expands to the statement in ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the ``.sql`` files in the query packages, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def expand_placeholders(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])}\n)", sql
    )


def render_statement(name: str) -> str:
    """Return the SQL for a query with all placeholders expanded."""
    return expand_placeholders(
        statement_files()[name].read_text(encoding="utf-8").strip()
    )
