"""Reference implementations of the queries in DuckDB SQL.

Each package stores these statements in its ``sql`` folder, named after the query. They read the input
tables by name, assume the default settings, and are used to validate the Spark results.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_SUBQUERIES = PACKAGE_DIR / "operators" / "sql" / "cleaned_history.sql"


def load_statements(root: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load the SQL statements under ``root``, keyed by query name, with the shared CTEs prepended to each."""
    shared_ctes = SHARED_SUBQUERIES.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_ctes}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(root.glob("*/sql/*.sql"))
        if path != SHARED_SUBQUERIES
    }
