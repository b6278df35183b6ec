"""Reference SQL (DuckDB dialect) stating what each batch query returns, one file per query.

The statements read the stored tables as views named after them. Tests run them in DuckDB and
compare with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
