"""Reference implementations of many of the queries, in plain DuckDB SQL over the same tables.

``NAME.sql`` implements the query of the same name and may reference the CTEs in ``shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# In dependency order: each CTE may reference the ones before it.
_SHARED_CTES = (
    "tsm_readings",
    "nutrient_means",
    "pixel_values",
    "shape_rings",
    "shape_pixels",
    "zone_pixels",
    "zone_values",
    "zone_tsm",
    "zone_trends",
    "kept_beds",
    "netcdf_entries",
    "netcdf_cells",
    "shapefile_records",
)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query(name: str) -> str:
    """Load a query's complete SQL, including the shared CTEs it depends on."""
    return with_shared_ctes(body(name))


def body(name: str) -> str:
    """Read a query's SELECT statement without the shared CTEs."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, directly or transitively."""
    definitions = []
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"\b{cte_name}\b", "\n".join([query, *definitions])):
            definitions.insert(0, f"{cte_name} AS (\n{body(f'shared/{cte_name}')})")
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{query})"
        if definitions
        else query
    )
