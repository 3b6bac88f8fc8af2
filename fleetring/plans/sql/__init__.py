"""Reference implementations of the core plans, in DuckDB SQL over the input tables.

The tests compare the plans with these statements, which favour clarity over speed. A statement
declares its dependencies in a line such as ``-- uses: ready_rings, strict_payloads``.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def build_query(name: str) -> str:
    """Build a self-contained query from the named statement, with its dependencies as CTEs."""
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        cte_name = pending.pop()
        statements[cte_name] = (
            files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        )
        uses_match = re.search(r"^-- uses: (.+)$", statements[cte_name], re.MULTILINE)
        dependencies[cte_name] = uses_match[1].split(", ") if uses_match else []
        pending += dependencies[cte_name]
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> list[str]:
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
