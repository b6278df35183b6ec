"""Stream readers with declared schemas: a folder of Parquet files read as new files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources.schemas import TABLES


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` with the declared schema of ``table``.

    ``file_glob`` limits the files taken (for a folder shared by several tables);
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(TABLES[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored table ``<data_dir>/<table>.parquet``: a single file, or a folder whose
    files arrive over time (taken oldest first, at most ``max_files_per_trigger`` per batch)."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if _is_folder(spark, path):
        return read_stream(spark, path, table, max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, data_dir, table, file_glob=f"{table}.parquet", max_files_per_trigger=max_files_per_trigger)
