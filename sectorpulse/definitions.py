"""Reference SQL definitions for the queries.

Each definition is a ``.sql`` file named after its query, in the ``sql`` folder next to the query's module. It targets
DuckDB, favors clarity over speed, and uses the query's default parameters. Tests check each query against it.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# Shared CTEs in this package's ``sql`` folder, in dependency order: each may reference those listed before it.
_SHARED_CTES = (
    "latest_rows",
    "sector_rows",
    "mention_totals",
    "counted_rows",
    "monthly_counts",
    "two_year_series",
    "timed_mentions",
    "announced_files",
    "event_records",
    "mention_records",
    "sector_records",
    "monthly_loads",
    "trend_cells",
)


def sql_definition(query: Callable) -> str | None:
    """Return a query's self-contained SQL over the dataset's tables, or ``None`` if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes = [f"result AS (\n{statement})"]
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{name}\b", cte) for cte in ctes):
            ctes.insert(
                0,
                f"{name} AS (\n{(files(__package__) / 'sql' / f'{name}.sql').read_text()})",
            )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
