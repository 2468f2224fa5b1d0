"""Independent DuckDB reference queries that tests use to verify the results of named queries.

Each statement is stored in a ``sql`` folder next to the query's code and is named for what it computes.
``@name`` expands to the statement with that name, so statements can be composed just like the queries.
"""

import re
from pathlib import Path


def load_statements() -> dict[str, str]:
    """Load all statements, keyed by name, with ``@name`` references recursively expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand_references(name: str) -> str:
        return re.sub(
            r"(?<=[\s(])@([a-z_]+)",
            lambda match: f"(\n{expand_references(match[1])})",
            templates[name],
        )

    return {name: expand_references(name) for name in sorted(templates)}
