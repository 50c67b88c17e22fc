"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is written for DuckDB over the six tables,
registered as views under their table names.  The test suite runs the
Spark query and the SQL side by side and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    folder = resources.files("tarmac.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
