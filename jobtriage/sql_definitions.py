"""Reference SQL definitions for validating job results on another engine.

Each job that can be expressed in SQL has a file of the same name in its package's `sql` folder. The
queries target DuckDB, read views named after the source tables, and use the default as-of date and
policy. They favor obvious correctness over performance, and may select from one another.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("jobtriage.plans", "jobtriage.streaming")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8").strip()
        for package in _SQL_PACKAGES
        for path in files(package).joinpath("sql").iterdir()
    }


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including those used only as dependencies of others."""
    return sorted(_load_statements())


def build_definition_query(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    statements, ctes = _load_statements(), {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[cte_name]):
            if table in statements and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
