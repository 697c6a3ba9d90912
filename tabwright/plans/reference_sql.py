"""Reference SQL of the jobs, one ``<job>.sql`` file each in ``plans/sql``.

Each file states a job's result in plain SQL over the source tables (views
named after the tables), with the job's example parameters written in.  The
tests run it with DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_reference_sql(folder: Path = SQL_DIR) -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(folder.glob("*.sql"))}
