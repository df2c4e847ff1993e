"""Load the reference SQL (DuckDB dialect) that defines the expected results of the exact corpus queries."""

from __future__ import annotations

from importlib import resources


def sql_statement(query_name: str) -> str:
    return (resources.files("tallymart.llm") / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )
