"""Independent DuckDB reference queries that define each job's expected output.

Each `<job>.sql` is stored next to its job's code and reads the input tables through views of the same name. `${name}`
expands to the statement in `name.sql` as a subquery. The tests compare every job against its reference query.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements in the package and `extra_dirs`, keyed by name, with placeholders expanded."""
    folders = (Path(__file__).parent, *extra_dirs)
    templates = {
        file.stem: file.read_text("utf-8")
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
