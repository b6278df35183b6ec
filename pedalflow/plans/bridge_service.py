"""How well one-lane bridges serve those who wait: overtaking, stalls, turns and hours with violations.

Everyone asks to cross at ``request_ts``, waits until ``enter_ts`` and occupies the bridge until
``exit_ts``. Each audit sweeps over the instants at which something changes, in slices of time, so that a
busy bridge is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.operators.dominance import count_overtaking
from pedalflow.operators.scan import latest_before, running_sums, time_bucket
from pedalflow.plans.bridges import load_crossings

HOUR_SECONDS = 3600
PEDESTRIAN = "pedestrian"
TURN_LIMITS = {PEDESTRIAN: 2}  # crossings that one turn may admit
OTHER_TURN_LIMIT = 3


def starvation_audit(spark: SparkSession, data_dir: str, slice_seconds: int = HOUR_SECONDS) -> DataFrame:
    """How long each crossing waited, and how many that asked later entered before it.

    A crossing that never entered is overtaken by all later ones that did. ``by_other_kinds`` counts those
    of another kind, which tells a direction that is kept waiting from mere disorder."""
    crossings = load_crossings(spark, data_dir)
    counts = count_overtaking(
        crossings, "crossing_id", ["bridge"], "kind", F.unix_micros("request_ts"), F.unix_micros("enter_ts"),
        time_bucket(F.col("request_ts"), slice_seconds), time_bucket(F.col("enter_ts"), slice_seconds),
    )
    return crossings.join(counts, "crossing_id").select(
        "crossing_id", "bridge", "kind",
        ((F.unix_micros("enter_ts") - F.unix_micros("request_ts")) / 1e6).alias("wait_s"),
        F.col("overtaking").alias("overtaken_by"),
        (F.col("overtaking") - F.col("same_kind")).alias("by_other_kinds"),
    )


def violation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bridge and hour, the crossings that shared the bridge with one of another kind at some moment.

    A sweep over each bridge and hour finds how long the bridge has been shared by several kinds up to
    every instant. A crossing takes part if that time grows while it is on the bridge, so pairs of
    crossings are never compared."""
    width = HOUR_SECONDS * 1_000_000
    enter, leave = F.unix_micros("enter_ts"), F.unix_micros("exit_ts")
    crossings = load_crossings(spark, data_dir).where(F.col("exit_ts") > F.col("enter_ts"))
    hours = F.sequence(time_bucket(F.col("enter_ts"), HOUR_SECONDS), F.floor((leave - 1) / F.lit(width)))
    inside = crossings.select("crossing_id", "bridge", "kind", enter.alias("enter"), leave.alias("leave"), F.explode(hours).alias("hour"))
    ends = F.array(
        F.struct(F.greatest("enter", F.col("hour") * width).alias("at"), F.lit(1).alias("step")),
        F.struct(F.least("leave", (F.col("hour") + 1) * width).alias("at"), F.lit(-1).alias("step")),
    )
    ends = inside.select("crossing_id", "bridge", "kind", "hour", F.inline(ends))
    slice_keys = ["bridge", "hour"]
    in_order = Window.partitionBy(*slice_keys).orderBy("at")
    present = F.sum("step").over(Window.partitionBy(*slice_keys, "kind").orderBy("at"))
    by_kind = ends.groupBy(*slice_keys, "kind", "at").agg(F.sum("step").alias("step")).withColumn("present", present)
    change = (F.col("present") > 0).cast("int") - (F.col("present") > F.col("step")).cast("int")
    instants = by_kind.groupBy(*slice_keys, "at").agg(F.sum(change).alias("change")).withColumn("kinds", F.sum("change").over(in_order))
    shared = F.when(F.col("kinds") > 1, F.lead("at").over(in_order) - F.col("at")).otherwise(0)
    before = F.coalesce(F.sum("shared").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    clock = instants.withColumn("shared", shared).select(*slice_keys, "at", before.alias("shared_before"))
    grown = F.max("shared_before") > F.min("shared_before")
    involved = ends.join(clock, [*slice_keys, "at"]).groupBy(*slice_keys, "crossing_id").agg(grown.alias("involved")).where("involved")
    return involved.groupBy(*slice_keys).agg(F.count(F.lit(1)).alias("crossings")).select(
        "bridge", F.timestamp_micros(F.col("hour") * width).alias("hour"), "crossings"
    )


def bridge_stalls(spark: SparkSession, data_dir: str, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Periods in which someone waited at an empty bridge, with the number of crossings that waited.

    Crossings that never entered are left out. Running counts give the state at every instant, and the
    state before it; a stall starts and ends where the two differ."""
    request, enter, leave = F.col("request_ts"), F.col("enter_ts"), F.col("exit_ts")
    waits, occupies = (enter > request).cast("int"), F.coalesce(leave > enter, F.lit(False)).cast("int")

    def change(ts: Column, asked: Column, begun: Column, occupied: Column) -> Column:
        return F.struct(ts.alias("ts"), asked.alias("asked"), begun.alias("begun"), occupied.alias("occupied"))

    none = F.lit(0)
    changes = F.array(change(request, waits, none, none), change(enter, none, waits, occupies), change(leave, none, none, -occupies))
    entered = load_crossings(spark, data_dir).where(enter.isNotNull())
    instants = entered.select("bridge", F.inline(changes)).where("ts IS NOT NULL").groupBy("bridge", "ts").agg(
        *[F.sum(c).alias(c) for c in ("asked", "begun", "occupied")]
    )
    bucket = time_bucket(F.col("ts"), bucket_seconds)
    totals = running_sums(instants, ["bridge"], ["ts"], bucket, {f"all_{c}": F.col(c) for c in ("asked", "begun", "occupied")})
    earlier = lambda c: F.col(f"all_{c}") - F.col(c)
    stalled = (F.col("all_asked") > F.col("all_begun")) & (F.col("all_occupied") == 0)
    was_stalled = (earlier("asked") > earlier("begun")) & (earlier("occupied") == 0)
    bounds = totals.select("bridge", "ts", "all_begun", earlier("asked").alias("asked_before"), stalled.alias("starts"), was_stalled.alias("ends"))
    bounds = bounds.where("starts != ends")
    numbered = running_sums(bounds, ["bridge"], ["ts"], bucket, {"stall": F.col("starts").cast("int")})
    # Everyone who asked before the end waited, but for those who had entered by the start.
    waiting = F.max(F.when(F.col("ends"), F.col("asked_before"))) - F.max(F.when(F.col("starts"), F.col("all_begun")))
    return numbered.groupBy("bridge", "stall").agg(
        F.min("ts").alias("stall_start"), F.max("ts").alias("stall_end"), waiting.alias("waiting")
    ).drop("stall")


def bridge_turns(spark: SparkSession, data_dir: str, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """The series of crossings of one kind that entered one after another, and whether each kept to the
    number that a turn may admit."""
    order, bucket = ["enter_ts", "crossing_id"], time_bucket(F.col("enter_ts"), bucket_seconds)
    entered = load_crossings(spark, data_dir).where("enter_ts IS NOT NULL").select("bridge", "kind", *order)
    seen = latest_before(entered, ["bridge"], order, bucket, {"_previous": F.col("kind")})
    starts = ~F.col("kind").eqNullSafe(F.col("_previous")["v"])
    turns = running_sums(seen.withColumn("_starts", starts.cast("int")), ["bridge"], order, bucket, {"turn": F.col("_starts")})
    limit = F.lit(OTHER_TURN_LIMIT)
    for kind, most in TURN_LIMITS.items():
        limit = F.when(F.col("kind") == kind, most).otherwise(limit)
    return turns.groupBy("bridge", "turn", "kind").agg(
        F.min("enter_ts").alias("first_enter_ts"), F.max("enter_ts").alias("last_enter_ts"), F.count(F.lit(1)).alias("crossings")
    ).withColumn("within_limit", F.col("crossings") <= limit).select(
        "bridge", "turn", "kind", "first_enter_ts", "last_enter_ts", "crossings", "within_limit"
    )
