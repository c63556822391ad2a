"""DuckDB reference SQL for the queries, used to validate the results of the Spark jobs.

Each statement is a file in the ``sql`` folder next to its query. A statement declares any dependencies on its first
line, such as ``-- uses: build_users, build_carts``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files(*extra_roots: Path) -> dict[str, Path]:
    """Find the SQL files in this package and in any extra roots with the same layout, keyed by name."""
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, *extra_roots: Path) -> str:
    """Combine the named statement and its dependencies as CTEs in one query over views of the input tables."""
    files = find_statement_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.+)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
