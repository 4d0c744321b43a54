"""DuckDB statements that state, as plain SQL over the shop's tables, what
some jobs return with their default parameters.  Tests run them next to the
Spark jobs; each file in ``sql/`` is named after the job it describes."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
