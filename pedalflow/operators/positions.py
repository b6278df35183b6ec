"""Global 1-based positions in a total order, without funnelling rows through one task.

``row_number()`` over a window with no partition sends every row to a single task. Here the rows
are range-partitioned and sorted by the order (Spark samples the keys, so even a heavily repeated
leading value is split as long as the full order key is unique), each row gets its index inside
its partition, the sorted rows are checkpointed so that both uses below see the same partitions,
and each partition's offset is the running total of the sizes of the partitions before it: an
aggregate with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.session import shared_dir


def with_global_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be unique per row)."""
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Index inside the partition: the id's low 33 bits count rows of the partition in order.
    ordered = ordered.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    fixed = ordered.checkpoint(eager=True)
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = fixed.join(offsets, on="_part", how="inner")
    numbered = numbered.withColumn(name, F.col("_off") + F.col("_idx") + 1)
    return numbered.drop("_part", "_mid", "_idx", "_off")
