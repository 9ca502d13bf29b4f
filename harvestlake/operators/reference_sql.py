"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<name>.sql`` file states what the job of that name returns, as
DuckDB SQL over the input tables registered as views under their names. The
test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text for a job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
