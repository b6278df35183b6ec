"""Monthly trip export files: reading them, and writing the trip table partitioned by month.

An export file is line-delimited JSON named ``2019MM_<suffix>.json``; its records do not carry the
month, so the month comes from the file name. Files without that prefix go to a quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from pedalflow.sources.schemas import BIKE_TRIPS, MONTHLY_FILE_RECORD

TRIP_TABLE = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("season", StringType()),
        StructField("ageRange", LongType()),
        StructField("idplug_station", LongType()),
        StructField("idunplug_station", LongType()),
        StructField("travel_time", LongType()),
        StructField("month", IntegerType()),
    ]
)
TRIP_TABLE_COLUMNS = ("trip_id", "month", "season", "ageRange", "idplug_station", "idunplug_station", "travel_time")


def read_monthly_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read export files with the declared record schema (no inference pass), adding
    ``source_file``: the name of the file each record came from. Any number of files."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    records = spark.read.schema(MONTHLY_FILE_RECORD).json(paths)
    return records.withColumn("source_file", F.col("_metadata.file_name")).select(*BIKE_TRIPS.names)


def split_by_month_file(trips: DataFrame, tag_months) -> tuple[DataFrame, DataFrame]:
    """(study rows with month and season, quarantined rows whole) by the file-name prefix."""
    tagged = tag_months(trips)
    good = tagged.filter(F.col("month").isNotNull()).select(*TRIP_TABLE_COLUMNS)
    bad = tagged.filter(F.col("month").isNull()).select(*trips.columns)
    return good, bad


def write_trip_table(good: DataFrame, bad: DataFrame, out_dir: str) -> None:
    """Write ``<out_dir>/trips`` partitioned by month and ``<out_dir>/quarantine``.

    Dynamic partition overwrite replaces exactly the months present in ``good``: rerunning a month
    replaces its partition and leaves the other months alone."""
    (
        good.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(f"{out_dir}/trips")
    )
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def read_trip_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(TRIP_TABLE).parquet(f"{out_dir}/trips").select(*TRIP_TABLE_COLUMNS)
