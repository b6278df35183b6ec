"""Reference SQL (DuckDB dialect) stating the final result of each stream job, one file per job.

The statements read the stored tables as views named after them; a stream job that drains the
whole table must end with exactly these rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
