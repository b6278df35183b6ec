"""Rendezvous hashing of stable record keys over weighted shards.

Every (key, shard) pair gets a hash-based score and a record goes to its best-scoring shard. A new
shard can only win records for itself, so growing from n to n + 1 shards moves about one record in
n + 1 and none between the old shards. The work is row-local: the key column and the shard weights
decide, nothing about other rows does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.session import shared_dir

SHARDS = 24
RECORD_OVERHEAD_BYTES = 8


def _score(key: Column, shard: int, weight: float) -> Column:
    """-weight / ln(u) for u uniform in (0, 1): the largest score falls to a shard in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.lit(-float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to. Records without a key share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("give each shard a positive weight")
    scored = [F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_max(F.array(*scored))["shard"]


def with_slots(rows: DataFrame, shard: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, ... without bringing a shard together in one task.

    The rows are checkpointed with the input partition they came from. Positions are counted within
    (shard, partition), which the size of an input split bounds whatever the keys are, and start at
    the number of rows that the shard has in earlier partitions.
    """
    shared_dir(rows.sparkSession)
    fixed = rows.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint()
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        fixed.groupBy(shard, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_row"))
    return (
        fixed.withColumn("_place", within)
        .join(starts, [shard, "_part"])
        .withColumn(slot, F.col("_start") + F.col("_place") - 1)
        .drop("_part", "_row", "_place", "_start")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Where each document is stored: its shard, its slot there, and its shard if one more were added.

    A null text has no bytes. Documents that share a doc_id, or have none, share a shard.
    """
    key = F.col("doc_id")
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD_BYTES).cast("bigint").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(rows, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
