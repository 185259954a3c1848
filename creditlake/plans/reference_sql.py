"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<name>.sql`` file is DuckDB SQL over the tables registered as views
under their names (``loan_records``, ``loan_scores``, ``intake_lines``) and
computes what the job of the same name returns. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
