"""Reference SQL: DuckDB statements of what some jobs return.

Each ``sql/<job>.sql`` file states a job's result over the raw tables,
registered as views under their table names. Tests run both and compare
them; the SQL never feeds the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
