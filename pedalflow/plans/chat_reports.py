"""What chat rooms did each day, and what their members missed while they were away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.scan import latest_before, number_bucket, running_sums
from pedalflow.plans.chat import SEQ_BUCKET, classify_events, load_events, with_room_order
from pedalflow.session import shared_dir

DAY_US = 86_400_000_000


def room_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and UTC day: members who did anything that counted, accepted messages, and how often these
    were delivered to others.

    A message reaches the members present but its sender, so a running count of members gives the number
    of deliveries and none is made. Members are reduced to a row a day before they are counted."""
    classified = classify_events(load_events(spark, data_dir)).where("effect != 'ignored'")
    change = F.when(F.col("effect") == "open", 1).when(F.col("effect") == "close", -1)
    counted = running_sums(classified, ["room"], ["seq"], number_bucket(F.col("seq"), SEQ_BUCKET), {"present": change})
    message, day = F.col("effect") == "message", F.floor(F.unix_micros("ts") / F.lit(DAY_US)).cast("int")
    members = counted.groupBy("room", F.date_from_unix_date(day).alias("day"), "member").agg(
        F.count_if(message).alias("messages"), F.sum(F.when(message, F.col("present") - 1).otherwise(0)).alias("deliveries")
    )
    return members.groupBy("room", "day").agg(
        F.count(F.lit(1)).alias("active_members"), F.sum("messages").alias("messages"), F.sum("deliveries").alias("deliveries")
    )


def catch_up_deliveries(spark: SparkSession, data_dir: str, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Every accepted message once for each member who was away when it was sent and came back later.

    An absence runs from the quit that closed a session to the join that opens the next one. Absences are
    spread over the stretches of the room's events that they cover, and meet the messages there, so the
    work grows with the messages missed. The events are checkpointed, as both sides read them."""
    shared_dir(spark)
    events = with_room_order(classify_events(load_events(spark, data_dir)), bucket_width).checkpoint(eager=True)
    effect, place = F.col("effect"), F.struct("seq", "room_pos")
    moves = latest_before(
        events.where(effect.isin("open", "close")), ["room", "member"], ["seq"], number_bucket(F.col("seq"), bucket_width),
        {"left": F.when(effect == "close", place)},
    )
    covered = F.sequence(number_bucket(F.col("left.v.room_pos"), bucket_width), number_bucket(F.col("room_pos"), bucket_width))
    absences = moves.where((effect == "open") & F.col("left").isNotNull()).select(
        "room", F.col("member").alias("recipient"), F.col("left.v.seq").alias("quit_seq"), F.col("seq").alias("join_seq"), F.explode(covered).alias("stretch")
    )
    messages = events.where(effect == "message").select(
        "room", F.col("seq").alias("event_seq"), F.col("member").alias("sender"), "body", number_bucket(F.col("room_pos"), bucket_width).alias("stretch")
    )
    missed = messages.join(absences, ["room", "stretch"]).where("event_seq > quit_seq AND event_seq < join_seq")
    return missed.select("room", "recipient", "join_seq", "event_seq", "sender", "body")
