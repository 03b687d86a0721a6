"""Jobs and queries as functions of (spark, feeds folder)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """Plain SQL stating what the query of the same name returns, for checking it."""
    return (SQL_DIR / f"{name}.sql").read_text()
