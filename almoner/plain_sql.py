"""Reference SQL implementations of the queries, used to validate their results on DuckDB.

The statements live in each package's `sql` folder, expect the warehouse tables as views and use the
default dates. `${name}` expands to another statement as a subquery, and `${name@2024-11-25}` does
the same with a different as-of date.
"""

import re
from pathlib import Path

from almoner.defaults import AS_OF


def load_sql(name: str) -> str:
    """Load the named SQL statement and expand its references."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_references(path.read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each `${name}` reference with the named statement as a subquery."""

    def render_subquery(match: re.Match) -> str:
        name, as_of = match.groups(default=str(AS_OF))
        return f"(\n{load_sql(name).replace(str(AS_OF), as_of)})"

    return re.sub(r"\$\{(\w+)(?:@([0-9-]+))?\}", render_subquery, statement)
