"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `sql/<query>.sql` file computes one query's result from the input tables
registered as views under their names. They are specifications for testing:
the Spark jobs never run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
