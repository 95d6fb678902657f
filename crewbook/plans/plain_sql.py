"""Reference DuckDB SQL queries that tests compare results against. Not designed to scale."""

from __future__ import annotations

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the CTEs in `shared_terms.sql` to `query`."""
    return f"{(_PLANS_DIR / 'shared_terms.sql').read_text('utf-8')}SELECT * FROM (\n{query})"


def load_sql_statements() -> dict[str, str]:
    """Load all reference SQL by query name. Statements expect views named after the raw tables."""
    files = sorted(_PLANS_DIR.glob("*/sql/*.sql"))
    return {file.stem: with_shared_ctes(file.read_text("utf-8")) for file in files}
