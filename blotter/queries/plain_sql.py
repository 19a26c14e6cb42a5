"""Reference queries in plain DuckDB SQL, used to verify results independently on small datasets.

Each `.sql` file is a single SELECT that can reference source tables and other files by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def load_sql_definitions() -> dict[str, str]:
    """Load the contents of every SQL file, keyed by file stem."""
    files = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in files}


def build_statement(name: str) -> str:
    """Build a complete SQL statement for the named query, with its dependencies as CTEs."""
    definitions = load_sql_definitions()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            definitions.keys() & set(_RELATION.findall(definitions[current]))
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte_name} AS (\n{definitions[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
