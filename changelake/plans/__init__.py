"""Ready-to-run jobs: each reads the tables under a root folder, composes the
operators and returns a DataFrame.  Every job takes ``(spark, root)``.

Where a job's result can be stated in SQL, the SQL sits beside it in
``sql/<job>.sql`` as an independent statement of what the job returns, written
against the same tables (one view per table).
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def job_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when it has none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def sql_statements() -> dict[str, str]:
    """All SQL statements by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
