"""Independent DuckDB formulations of the queries that have an exact answer.

Each ``sql/<query>.sql`` file states what the query of the same name returns, written directly in
SQL over the landed tables (registered as views under their names) with the default parameters.
The tests run both and compare; the SQL is never used by the Spark jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
