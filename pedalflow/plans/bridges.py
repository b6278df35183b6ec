"""Audits of the one-lane bridge log: safety violations, occupancy over time and waiting times.

A crossing requests entry at ``request_ts``, occupies the bridge during ``[enter_ts, exit_ts)`` and
is finished from ``exit_ts``. Crossings of different kinds ('north', 'south', 'pedestrian') must
never share the bridge; crossings of one kind may.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.range_join import overlapping_pairs
from pedalflow.operators.scan import running_sums, time_bucket
from pedalflow.session import run_folder
from pedalflow.sources.sinks import write_parquet_tables
from pedalflow.sources.tables import distinct_by, read_table

CONFLICT_COLUMNS = ("bridge", "crossing_a", "kind_a", "crossing_b", "kind_b", "overlap_start", "overlap_end")


def load_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, data_dir, "crossings"), "crossing_id")


def conflicts(crossings: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Unordered pairs of overlapping non-empty crossings of different kinds on one bridge."""
    cols = crossings.select("crossing_id", "bridge", "kind", "enter_ts", "exit_ts")
    pairs = overlapping_pairs(
        cols, ["bridge"], "enter_ts", "exit_ts", F.col("a_kind") < F.col("b_kind"), bucket_seconds=bucket_seconds
    )
    return pairs.select(
        F.col("a_bridge").alias("bridge"),
        F.col("a_crossing_id").alias("crossing_a"),
        F.col("a_kind").alias("kind_a"),
        F.col("b_crossing_id").alias("crossing_b"),
        F.col("b_kind").alias("kind_b"),
        F.greatest("a_enter_ts", "b_enter_ts").alias("overlap_start"),
        F.least("a_exit_ts", "b_exit_ts").alias("overlap_end"),
    )


def interval_conflicts(spark: SparkSession, data_dir: str, bucket_seconds: int = 60) -> DataFrame:
    return conflicts(load_crossings(spark, data_dir), bucket_seconds)


def _occupancy_deltas(crossings: DataFrame) -> DataFrame:
    """Signed changes of waiting, inside and finished at each request, entry and exit instant.

    Every instant gets a row, even when nothing changes at it (an empty waiting interval)."""
    req, ent, ext = F.col("request_ts"), F.col("enter_ts"), F.col("exit_ts")
    waits = ent.isNull() | (ent > req)
    inside = ent.isNotNull() & (ext.isNull() | (ext > ent))
    changes = F.array(
        F.struct(req.alias("ts"), F.when(waits, 1).otherwise(0).alias("w"), F.lit(0).alias("i"), F.lit(0).alias("f")),
        F.struct(
            ent.alias("ts"),
            F.when(waits, -1).otherwise(0).alias("w"),
            F.when(inside, 1).otherwise(0).alias("i"),
            F.lit(0).alias("f"),
        ),
        F.struct(
            ext.alias("ts"),
            F.lit(0).alias("w"),
            F.when(inside, -1).otherwise(0).alias("i"),
            F.lit(1).alias("f"),
        ),
    )
    rows = crossings.select("bridge", "kind", F.explode(changes).alias("c")).filter(F.col("c.ts").isNotNull())
    return rows.groupBy("bridge", "kind", F.col("c.ts").alias("ts")).agg(
        F.sum("c.w").alias("dw"), F.sum("c.i").alias("di"), F.sum("c.f").alias("df")
    )


def running_occupancy(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Waiting, inside and finished per bridge and kind after all changes at each instant.

    The running totals are a bucketed scan: per (bridge, kind, hour) in parallel, plus the totals
    carried from earlier hours, so a very busy bridge is not one task."""
    crossings = load_crossings(spark, data_dir).filter(
        F.col("exit_ts").isNull() | F.col("enter_ts").isNull() | (F.col("exit_ts") >= F.col("enter_ts"))
    )
    deltas = _occupancy_deltas(crossings)
    totals = running_sums(
        deltas,
        ["bridge", "kind"],
        ["ts"],
        time_bucket(F.col("ts"), bucket_seconds),
        {"waiting": F.col("dw"), "inside": F.col("di"), "finished": F.col("df")},
    )
    return totals.select("bridge", "kind", "ts", "waiting", "inside", "finished")


def peak_occupancy(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """The most crossings of each kind inside each bridge at once, and the first instant of it."""
    entered = load_crossings(spark, data_dir).filter(
        F.col("enter_ts").isNotNull() & (F.col("exit_ts").isNull() | (F.col("exit_ts") >= F.col("enter_ts")))
    )
    changes = F.array(
        F.struct(F.col("enter_ts").alias("ts"), F.lit(1).alias("d")),
        F.struct(F.col("exit_ts").alias("ts"), F.lit(-1).alias("d")),
    )
    rows = entered.select("bridge", "kind", F.explode(changes).alias("c")).filter(F.col("c.ts").isNotNull())
    deltas = rows.groupBy("bridge", "kind", F.col("c.ts").alias("ts")).agg(F.sum("c.d").alias("d"))
    totals = running_sums(deltas, ["bridge", "kind"], ["ts"], time_bucket(F.col("ts"), bucket_seconds), {"inside": F.col("d")})
    best = totals.groupBy("bridge", "kind").agg(F.min(F.struct((-F.col("inside")).alias("n"), F.col("ts").alias("ts"))).alias("b"))
    return best.select("bridge", "kind", (-F.col("b.n")).cast("bigint").alias("peak_inside"), F.col("b.ts").alias("first_peak_ts"))


def crossing_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    crossings = load_crossings(spark, data_dir)
    wait_us = F.unix_micros("enter_ts") - F.unix_micros("request_ts")
    agg = crossings.groupBy("bridge", "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("enter_ts").alias("entered"),
        F.sum(wait_us.cast("decimal(38,0)")).alias("_wait_us"),
        F.max(wait_us).alias("_max_us"),
    )
    mean = F.when(F.col("entered") > 0, F.col("_wait_us").cast("double") / F.col("entered") / 1e6)
    return agg.select(
        "bridge",
        "kind",
        "requests",
        "entered",
        (F.col("requests") - F.col("entered")).alias("never_entered"),
        mean.alias("mean_wait_s"),
        (F.col("_max_us") / 1e6).alias("max_wait_s"),
    )


def bridge_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, bucket_seconds: int = 60) -> DataFrame:
    """Per bridge and kind: crossings, duplicate records, never entered, still on the bridge,
    clock-skew records and crossings in safety violations.

    Stored in ``out_dir``: the clock-skew records, whole (``quarantine``), and the conflicting pairs
    (``conflicts``); the violation counts are read back from the stored pairs.
    """
    out_dir = out_dir or run_folder(spark, "bridge_audit")
    records = read_table(spark, data_dir, "crossings")
    skewed = records.filter(F.col("exit_ts") < F.col("enter_ts"))
    copies = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    write_parquet_tables(
        {f"{out_dir}/quarantine": skewed, f"{out_dir}/conflicts": conflicts(copies.drop("copies"), bucket_seconds)}
    )
    pairs = copies.sparkSession.read.parquet(f"{out_dir}/conflicts")
    involved = (
        pairs.select("bridge", F.col("crossing_a").alias("crossing_id"), F.col("kind_a").alias("kind"))
        .unionByName(pairs.select("bridge", F.col("crossing_b").alias("crossing_id"), F.col("kind_b").alias("kind")))
        .distinct()
        .groupBy("bridge", "kind")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    audit = copies.groupBy("bridge", "kind").agg(
        F.count(F.lit(1)).alias("crossings"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("duplicates"),
        F.count_if(F.col("enter_ts").isNull()).alias("never_entered"),
        F.count_if(F.col("enter_ts").isNotNull() & F.col("exit_ts").isNull()).alias("on_bridge"),
        F.count_if(F.col("exit_ts") < F.col("enter_ts")).alias("clock_skew"),
    )
    out = audit.join(involved, on=["bridge", "kind"], how="left")
    return out.select(
        "bridge", "kind", "crossings", "duplicates", "never_entered", "on_bridge", "clock_skew",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def crossing_throughput(spark: SparkSession, data_dir: str, width_seconds: int = 3600) -> DataFrame:
    """Crossings finished per bridge, kind and epoch-aligned hour of their exit, with the mean time
    they spent on the bridge. Only crossings that entered and left in order count; one grouped pass."""
    done = load_crossings(spark, data_dir).filter(
        F.col("enter_ts").isNotNull() & F.col("exit_ts").isNotNull() & (F.col("exit_ts") >= F.col("enter_ts"))
    )
    micros = F.unix_micros("exit_ts")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(width_seconds * 1_000_000)))
    inside_us = F.unix_micros("exit_ts") - F.unix_micros("enter_ts")
    agg = done.groupBy("bridge", "kind", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("finished"), F.sum(inside_us.cast("decimal(38,0)")).alias("_inside_us")
    )
    return agg.select(
        "bridge", "kind", "hour", "finished", (F.col("_inside_us").cast("double") / F.col("finished") / 1e6).alias("mean_inside_s")
    )
