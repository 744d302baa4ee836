"""DuckDB reference queries for validating job output against a second engine.

Each `<name>.sql` is stored next to the code it validates and is written for clarity, not speed. It
reads the tables `raw_orders`, `raw_returns` and so on, plus any queries it declares as dependencies
in a `-- uses: first, second` line. The queries are only used by tests, so they are in the source
tree but not in the installed package.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the `.sql` files in the package and any extra folders, keyed by file stem."""
    folders = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}


def build_expected_sql(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query with all of its dependencies inlined as CTEs."""
    files = find_sql_files(*extra_folders)
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = [
            dep
            for line in _USES_PATTERN.findall(queries[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[current] if dep not in queries]
    ctes = [
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
