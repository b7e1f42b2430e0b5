"""Reference implementations of the plans in DuckDB SQL, not optimized for scale.

Tests compare each plan with the SQL file of the same name. A query may reference input tables and
other SQL files by name. Exposure is assumed to have at most nine decimal places, and monetary
amounts at most two.
"""

import re
from importlib.resources import files

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _load_statements() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def list_query_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_statements())


def build_query(name: str) -> str:
    """Build a single SQL statement for the named query, including its dependencies as CTEs."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for source in _SOURCE_TABLE_PATTERN.findall(statements[cte_name]):
            if source in statements and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
