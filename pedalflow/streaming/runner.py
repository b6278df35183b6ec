"""Running stream jobs to completion, and micro-batch jobs that correct what they wrote earlier.

Progress, de-duplication and aggregates are kept by Spark, in its checkpoint and state store. A job whose
output is not a plain append writes each micro-batch's rows to a folder of its own,
``<root>/<table>/batch=<id>``, and reads only what earlier batches wrote. Spark repeats a batch that was
stopped with the same id and the same input, so its folders are overwritten with the same rows, and
nothing is lost or doubled wherever the job stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"


def drain(writer, checkpoint: str) -> None:
    """Start ``writer`` with its checkpoint, process all input available now, and wait."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class BatchOutput:
    """The tables that a job's micro-batches write, as seen by batch ``batch``, or by readers if it is None."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], batch: int | None = None):
        self.spark, self.root, self.schemas, self.batch = spark, root, schemas, batch

    def rows(self, name: str) -> DataFrame:
        """What earlier batches wrote, with the number of the ``batch``."""
        schema = StructType([*self.schemas[name].fields, StructField(BATCH, LongType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return rows if self.batch is None else rows.where(F.col(BATCH) < self.batch)

    def latest(self, name: str) -> DataFrame:
        """What the last batch wrote: for tables that every batch writes as a whole."""
        # Looked up in a table with a row for every batch, since the last one may have left this table empty.
        last = self.batch - 1 if self.batch is not None else self.rows("batches").agg(F.max("id")).first()[0]
        return self.rows(name).where(F.col(BATCH) == last).drop(BATCH)

    def write(self, name: str, df: DataFrame) -> None:
        columns = self.schemas[name].names
        df.select(*columns).write.mode("overwrite").parquet(f"{self.root}/{name}/{BATCH}={self.batch}")

    def written(self, name: str) -> DataFrame:
        """What this batch has written."""
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/{name}/{BATCH}={self.batch}")


def run_batches(
    stream: DataFrame, root: str, tables: dict[str, StructType | str], step: Callable[[DataFrame, BatchOutput], None], output_mode: str = "append"
) -> BatchOutput:
    """Drive ``stream`` through ``step(rows, output)`` until its input is drained; returns all output.

    ``tables`` gives the schema of each table, or its columns as ``name type, ...``. Every step must write
    each table that is read by ``latest``.
    """
    spark = stream.sparkSession
    tables = {name: StructType.fromDDL(t) if isinstance(t, str) else t for name, t in tables.items()}
    tables["batches"] = StructType([StructField("id", LongType())])
    for name, schema in tables.items():  # an empty batch before the first, so that every table can be read
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}/{BATCH}=-1")

    def each(rows: DataFrame, batch: int) -> None:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        output = BatchOutput(spark, root, tables, int(batch))
        step(rows, output)
        output.write("batches", spark.createDataFrame([(int(batch),)], tables["batches"]))
        rows.unpersist()

    drain(stream.writeStream.outputMode(output_mode).foreachBatch(each), f"{root}/_checkpoint")
    return BatchOutput(spark, root, tables)


def not_replaced(rows: DataFrame, starts: DataFrame, place: str, keys: Sequence[str] = ()) -> DataFrame:
    """The rows that still stand where later batches write everything from some place on anew.

    ``starts`` holds, for each batch and key, the ``start`` from which on the batch's rows replace all
    earlier ones. It has one row for each of them, a small part of ``rows``.
    """
    later = Window.partitionBy(*keys).orderBy(F.desc(BATCH)).rowsBetween(Window.unboundedPreceding, -1)
    replaced = starts.select(*keys, BATCH, F.min("start").over(later).alias("_replaced_from"))
    standing = rows.join(replaced, [*keys, BATCH]).where(F.col("_replaced_from").isNull() | (F.col(place) < F.col("_replaced_from")))
    return standing.drop("_replaced_from", BATCH)


