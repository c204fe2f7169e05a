"""DuckDB statements that state what some jobs return, over the same tables
registered as views under their names. The tests compare the jobs with them."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
