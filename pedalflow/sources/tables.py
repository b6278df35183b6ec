"""Batch readers for the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference, columns pruned by Catalyst)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key. Rows that share the key are identical copies, so any one of them will do.

    Apply every row filter before this, not after: Catalyst cannot push a filter on a non-key
    column below the de-duplication, and filtering first shrinks the shuffle.
    """
    return df.dropDuplicates(list(keys))
