"""Reference SQL that defines the expected results of the exact (non-approximate) queries.

Each package stores one file per query in its `sql` directory, written in DuckDB's dialect and referencing tables
by name. The statements favour readability over performance; the tests compare query results against them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("plans", "jobs", "streaming", "models")


def collect_sql_statements() -> dict[str, str]:
    """Return the reference SQL statements, keyed by query name."""
    sql_dirs = (resources.files("tallymart") / package / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
