"""The named jobs. Each is ``job(spark, tables_dir, **params) -> DataFrame`` and reads the
tables of ``tables_dir`` (see ``wikilake.sources.tables``).

Many jobs have a reference statement in ``sql/<job>.sql``: the same result written as
plain SQL over the tables registered as views under their own names. The test suite runs
those statements in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
