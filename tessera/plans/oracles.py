"""Reference SQL of the jobs that plain SQL can state, as DuckDB text over the landed tables.

Each ``sql/<job>.sql`` file states what the job of the same name returns,
written independently of the Spark plan; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every file in ``sql/``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
