"""Jobs: each reads the stored tables under a folder and runs one operator.

A job takes (spark, root), where root holds one Parquet file per table, and
returns the result DataFrame. Jobs that write tables (snapshots, streams)
return what they published, read back. Reference SQL for checking a job
lives in `sql/<job>.sql`, written for DuckDB over views named like the tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job `name` returns."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
