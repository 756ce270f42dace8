"""Reference SQL for validating query results against a second engine.

Each package keeps its statements, written in DuckDB's dialect, in its ``sql`` directory. They
read the input tables by name and reference each other as subqueries with ``$name`` placeholders.
"""

import re
from pathlib import Path

SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def spec_sql(name: str) -> str:
    """Load the SQL statement called ``name`` with all references expanded."""
    return expand_sql_references(SPEC_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace every ``$name`` in ``statement`` with the referenced statement as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{spec_sql(match[1])})", statement)
