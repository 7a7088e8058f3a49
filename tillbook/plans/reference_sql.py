"""Reference SQL: DuckDB statements that state what a job returns, used to test the jobs.

Each file in ``sql/`` is named after the job it checks and reads the tables as views named
after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
