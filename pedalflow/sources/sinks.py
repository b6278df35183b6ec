"""Writing several independent tables at once.

Each write is its own Spark job; submitting them from a few driver threads lets the scheduler run
them side by side instead of one after another, which matters when each table is small.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_parquet_tables(tables: dict[str, DataFrame], threads: int = 4) -> None:
    """Overwrite each ``path`` with its DataFrame, several jobs at a time; re-raise any failure."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
        futures = [pool.submit(df.write.mode("overwrite").parquet, path) for path, df in tables.items()]
        for future in futures:
            future.result()
