"""Monthly trip files picked up as they land, kept as one trip table partitioned by month.

The landing folder holds one sub-folder per export file, ``source_file=<name>/``. A delivery of that
file is one JSON-lines file in it, or several part files of one Spark write, which share an id in
their names. Deliveries may arrive in any order, spread over several micro-batches, and a file may be
delivered again whole. Every micro-batch stores its rows under its own number, so a repeated batch
replaces itself; readers take the newest delivery of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from pedalflow.plans.trips import tag_months
from pedalflow.sources.schemas import MONTHLY_FILE_RECORD
from pedalflow.sources.trip_files import TRIP_TABLE, TRIP_TABLE_COLUMNS
from pedalflow.streaming.runner import drain

LANDED_RECORD = StructType(MONTHLY_FILE_RECORD.fields + [StructField("source_file", StringType())])


# Names of part files: part-<number>-<id of the write>, then sometimes a file counter.
PART_FILE = r"^part-\d+-(.+?)(?:[.-]c\d+)?\.json.*$"


def latest_delivery(rows: DataFrame) -> DataFrame:
    """Keep, for each export file, only the records of its newest delivery.

    The newest deliveries are one short row per export file, fewer than the stored files that Spark lists
    to read the table. They are broadcast, so the records themselves are neither sorted nor shuffled.
    """
    deliveries = rows.groupBy("source_file", "delivery").agg(F.max("delivered_at").alias("delivered_at"))
    newest = deliveries.groupBy("source_file").agg(
        F.max_by("delivery", F.struct("delivered_at", "delivery")).alias("delivery")
    )
    return rows.join(F.broadcast(newest), on=["source_file", "delivery"], how="left_semi")


def read_landed_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trip table that ``ingest_trip_files`` keeps: the newest delivery of every export file."""
    extra = [StructField(n, t) for n, t in (("source_file", StringType()), ("delivery", StringType()), ("delivered_at", TimestampType()))]
    stored = spark.read.schema(StructType(TRIP_TABLE.fields + extra)).parquet(f"{out_dir}/trips")
    return latest_delivery(stored).select(*TRIP_TABLE_COLUMNS)


def store_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the landed rows of one micro-batch to the trip table or, where the file names no month, to the quarantine.

    The rows to quarantine are counted while the trips are written. Landed files are read again only if there are any.
    """
    origin = ["source_file", "delivery", "delivered_at", "batch"]
    rows = tag_months(batch).withColumn("batch", F.lit(batch_id))
    monthless = F.col("month").isNull()
    counted = Observation()

    def write(df: DataFrame, path: str, *parts: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(f"{out_dir}/{path}")
        )

    good = rows.observe(counted, F.count_if(monthless).alias("monthless")).filter(~monthless)
    write(good.select(*TRIP_TABLE_COLUMNS, *origin), "trips", "month", "source_file", "batch")
    if counted.get["monthless"]:
        write(rows.filter(monthless).select(*MONTHLY_FILE_RECORD.names, *origin), "quarantine", "source_file", "batch")


def ingest_trip_files(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the landing folder into ``<out_dir>/trips`` (by month, file and micro-batch) and
    ``<out_dir>/quarantine`` (files without a ``2019MM_`` name), then read the trip table back.

    Both folders hold every delivery; ``latest_delivery`` picks the current ones."""
    reader = spark.readStream.schema(LANDED_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.json(landing_dir).select(
        "*",
        F.regexp_replace("_metadata.file_name", PART_FILE, "$1").alias("delivery"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
    )

    # Makes the folder, so that it can be read before any file is quarantined.
    nothing = spark.range(0).withColumn("source_file", F.lit(""))
    nothing.write.mode("ignore").partitionBy("source_file").parquet(f"{out_dir}/quarantine")
    drain(landed.writeStream.foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, out_dir)), f"{out_dir}/_checkpoint")
    return read_landed_trips(spark, out_dir)
