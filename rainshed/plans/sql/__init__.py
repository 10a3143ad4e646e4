"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour clarity over speed and use pairwise comparisons where that is simplest. The jobs
never run them; the tests check each job against its reference query. A query may read the input
tables and any other query by name. A ``-- substitute: a = b`` directive replaces ``a`` with ``b``
throughout the query and its dependencies.
"""

import re
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION = re.compile(r"^-- substitute: (\w+) = (\w+)$", re.MULTILINE)


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load the named SQL query, inlining its dependencies as common table expressions."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path for directory in search_dirs for path in directory.glob("*.sql")
    }
    substitutions = dict(
        _SUBSTITUTION.findall(sql_files[name].read_text(encoding="utf-8"))
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in sql_files and cte_name not in ctes:
            sql = sql_files[substitutions.get(cte_name, cte_name)].read_text(
                encoding="utf-8"
            )
            for dependency in _TABLE_REFERENCE.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
