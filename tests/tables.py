"""Small input tables for tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pedalflow.sources.schemas import TABLES

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def fill(table: str, rows: list[dict]) -> list[tuple]:
    names = TABLES[table].names
    return [tuple(r.get(n) for n in names) for r in rows]


def write_tables(spark, **tables) -> str:
    """A fresh folder holding ``<name>.parquet`` for each table given as a list of dicts."""
    folder = tempfile.mkdtemp(prefix="pedalflow-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(fill(name, rows), TABLES[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def write_in_parts(spark, folder: str, table: str, parts: list[list[dict]]) -> None:
    """Append each part as its own file of the folder table ``<table>.parquet``, in order."""
    path = os.path.join(folder, f"{table}.parquet")
    for rows in parts:
        spark.createDataFrame(fill(table, rows), TABLES[table]).coalesce(1).write.mode("append").parquet(path)
