"""Ordered merge of ascending producer runs, its final prefix, and per-producer validation.

A run is the values of one producer in ``seq`` order. ``-1`` ends the run (rows after the first
``-1`` are strays) and ``-2`` is an empty slot; neither is ever a value of the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.positions import with_global_positions
from pedalflow.operators.scan import latest_before, number_bucket
from pedalflow.sources.tables import distinct_by, read_table

END_OF_RUN = -1
EMPTY_SLOT = -2
MERGE_ORDER = ("value", "producer", "seq")
MERGE_COLUMNS = ("position", "value", "producer", "seq")


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, data_dir, "runs"), "producer", "seq")


def run_ends(runs: DataFrame) -> DataFrame:
    """Per producer: the seq of its first end marker (null if it has not ended)."""
    return runs.groupBy("producer").agg(F.min(F.when(F.col("value") == END_OF_RUN, F.col("seq"))).alias("end_seq"))


def with_run_ends(runs: DataFrame) -> DataFrame:
    """Attach ``end_seq``. The per-producer aggregate is small and adaptive execution broadcasts it;
    if it is not, the shuffle join on producer is split by skew handling for very long runs."""
    return runs.join(run_ends(runs), on="producer", how="left")


def before_end(df: DataFrame):
    return F.col("end_seq").isNull() | (F.col("seq") < F.col("end_seq"))


def kept_values(runs: DataFrame) -> DataFrame:
    """The non-negative values of each run before its end."""
    tagged = with_run_ends(runs)
    return tagged.filter(before_end(tagged) & (F.col("value") >= 0)).select("producer", "seq", "value")


def merge(kept: DataFrame) -> DataFrame:
    return with_global_positions(kept, MERGE_ORDER).select(*MERGE_COLUMNS)


def merge_sorted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge(kept_values(load_runs(spark, data_dir)))


def final_limit(runs: DataFrame):
    """The largest value that is final, as a scalar subquery.

    Unfinished producers may still add values at or above their current maximum, so everything up
    to the smallest such maximum is final. An unfinished producer without values blocks everything
    (-1); with every producer ended, everything is final.
    """
    stats = runs.groupBy("producer").agg(
        F.max(F.col("value") == END_OF_RUN).alias("ended"),
        F.max(F.when(F.col("value") >= 0, F.col("value"))).alias("top"),
    )
    open_runs = ~F.col("ended")
    summary = stats.agg(
        F.count_if(open_runs).alias("unfinished"),
        F.count_if(open_runs & F.col("top").isNull()).alias("blocked"),
        F.min(F.when(open_runs, F.col("top"))).alias("frontier"),
    )
    limit = (
        F.when(F.col("blocked") > 0, F.lit(-1))
        .when(F.col("unfinished") == 0, F.lit(9223372036854775807))
        .otherwise(F.col("frontier"))
        .cast("bigint")
    )
    return summary.select(limit).scalar()


def merge_safe_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged rows already final. They form a prefix of the full merge (the merge is ordered by
    value first), so numbering the prefix alone gives the full merge's positions."""
    runs = load_runs(spark, data_dir)
    final = kept_values(runs).filter(F.col("value") <= final_limit(runs))
    return merge(final)


def producer_status(spark: SparkSession, data_dir: str, bucket_width: int = 4096) -> DataFrame:
    """Validate every run: ended, counts of values, empty slots and strays, first and last value,
    ascending order, and slots missing between 1 and the run's end."""
    tagged = with_run_ends(load_runs(spark, data_dir))
    kept = before_end(tagged) & (F.col("value") >= 0)
    scanned = latest_before(
        tagged, ["producer"], ["seq"], number_bucket(F.col("seq"), bucket_width), {"prev": F.when(kept, F.col("value"))}
    )
    descent = kept & F.col("prev").isNotNull() & (F.col("prev")["v"] > F.col("value"))
    limit = F.coalesce(F.col("end_seq"), F.col("seq"))
    agg = scanned.groupBy("producer").agg(
        F.max(F.col("end_seq").isNotNull()).alias("ended"),
        F.count_if(kept).alias("values"),
        F.count_if(before_end(scanned) & (F.col("value") == EMPTY_SLOT)).alias("empty_slots"),
        F.count_if(F.col("seq") > F.col("end_seq")).alias("strays"),
        F.min(F.when(kept, F.struct("seq", "value"))).alias("first"),
        F.max(F.when(kept, F.struct("seq", "value"))).alias("last"),
        F.count_if(descent).alias("descents"),
        F.max(F.when(F.col("end_seq").isNull(), F.col("seq")).otherwise(F.col("end_seq"))).alias("limit"),
        F.count_if((F.col("seq") >= 1) & (F.col("seq") <= limit)).alias("slots_seen"),
    )
    return agg.select(
        "producer",
        "ended",
        "values",
        "empty_slots",
        "strays",
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("last_value"),
        (F.col("descents") == 0).alias("ascending"),
        F.greatest(F.col("limit") - F.col("slots_seen"), F.lit(0)).cast("bigint").alias("missing_slots"),
    )
