"""Reference SQL for the queries, used to test them.

Each query's SQL is a ``.sql`` file in ``navscore/plans/sql`` named after the
query.  Queries over stored histories share ``stored_history.sql``, a plain-SQL
decoding of the cell table and the category map written independently of the
DataFrame operators; their file holds only the final ``SELECT`` (or further
common table expressions starting with a comma).  Files that start with
``-- standalone`` are complete queries of their own.  The SQL runs
on DuckDB over the tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX_NAME = "stored_history"


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith("-- standalone"):
        return body
    prefix = (SQL_DIR / f"{PREFIX_NAME}.sql").read_text().rstrip()
    if body.lstrip().startswith(","):
        return prefix + "\n" + body
    return prefix + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX_NAME)
