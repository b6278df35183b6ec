"""Chat rooms as an event log: membership sessions, deliveries and room activity.

Per (room, member), in ``seq`` order, a join opens a session unless one is open and a quit closes
the open one; repeated joins and quits without a session change nothing. After any join or quit
the member is in (join) or out (quit), so the state before an event is simply the latest earlier
join or quit of that member. That "latest earlier" value comes from a bucketed scan, so members
and rooms of any size are processed in parallel slices of ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.scan import latest_before, number_bucket, running_sums
from pedalflow.session import shared_dir
from pedalflow.sources.tables import distinct_by, read_table

SEQ_BUCKET = 4096
DELIVERY_COLUMNS = ("event_seq", "room", "sender", "recipient", "kind", "body")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, data_dir, "room_events"), "seq")


def classify_events(events: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``effect``: 'open', 'close', 'message' (from a present member) or 'ignored', and
    ``session``: a key shared by the events of one session of the member.

    One ordered pass gives, per event, the member's latest earlier join or quit (the state) and
    latest earlier quit. No quit falls inside an open session except the one that closes it, so the
    latest earlier quit names the session of the opening join, of the messages inside it and of the
    closing quit alike."""
    action = F.col("action")
    scanned = latest_before(
        events,
        ["room", "member"],
        ["seq"],
        number_bucket(F.col("seq"), bucket_width),
        {"_state": F.when(action.isin("join", "quit"), action), "_quit": F.when(action == "quit", F.col("seq"))},
    )
    was_in = F.coalesce(F.col("_state")["v"] == "join", F.lit(False))
    effect = (
        F.when((action == "join") & ~was_in, "open")
        .when((action == "quit") & was_in, "close")
        .when((action == "message") & was_in, "message")
        .otherwise("ignored")
    )
    session = F.coalesce(F.col("_quit")["v"], F.lit(-1)).cast("bigint")
    return scanned.withColumn("effect", effect).withColumn("session", session).drop("_state", "_quit")


def sessions_of(classified: DataFrame) -> DataFrame:
    """One row per session: its opening join, closing quit (null while open) and its messages,
    from a single aggregation over the session key."""
    effect = F.col("effect")
    stamp = F.struct(F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    agg = classified.filter(effect != "ignored").groupBy("room", "member", "session").agg(
        F.min(F.when(effect == "open", stamp)).alias("_open"),
        F.min(F.when(effect == "close", stamp)).alias("_close"),
        F.count_if(effect == "message").alias("messages"),
    )
    return agg.filter(F.col("_open").isNotNull()).select(
        "room",
        "member",
        F.col("_open.seq").alias("join_seq"),
        F.col("_open.ts").alias("join_ts"),
        F.col("_close.seq").alias("quit_seq"),
        F.col("_close.ts").alias("quit_ts"),
        F.col("messages").cast("bigint").alias("messages"),
    )


def presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of(classify_events(load_events(spark, data_dir)))


def members_present(spark: SparkSession, data_dir: str, at_seq: int | None = None) -> DataFrame:
    """Members inside a session at ``at_seq`` (default: the last event), with the opening join."""
    events = load_events(spark, data_dir)
    sessions = sessions_of(classify_events(events))
    at = F.lit(at_seq) if at_seq is not None else read_table(spark, data_dir, "room_events").select(F.max("seq")).scalar()
    present = sessions.filter((F.col("join_seq") <= at) & (F.col("quit_seq").isNull() | (F.col("quit_seq") > at)))
    return present.select("room", "member", F.col("join_seq").alias("since_seq"), F.col("join_ts").alias("since_ts"))


def with_room_order(classified: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``room_pos``: the event's position 1, 2, ... within its room, from a bucketed scan."""
    return running_sums(
        classified, ["room"], ["seq"], number_bucket(F.col("seq"), bucket_width), {"room_pos": F.lit(1)}
    )


def deliveries(classified: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Every delivery: announcements of opens and closes, messages to the other present members,
    and an acknowledgement to each joiner and sender.

    Presence is a range join of events with sessions on ``join_seq <= seq < quit_seq``. It runs as
    an equi-join on (room, bucket of the room position): each session is spread over the buckets
    of room positions it covers (an open session up to its room's last event). The spread grows
    with the events a session sees, hence with the deliveries it receives, not with the length of
    the log."""
    ordered = classified if "room_pos" in classified.columns else with_room_order(classified, bucket_width)
    effect = F.col("effect")
    mark = F.struct(F.col("seq").alias("seq"), F.col("room_pos").alias("pos"))
    sessions = ordered.filter(effect.isin("open", "close")).groupBy("room", "member", "session").agg(
        F.min(F.when(effect == "open", mark)).alias("_open"), F.min(F.when(effect == "close", mark)).alias("_close")
    ).filter(F.col("_open").isNotNull())
    last = ordered.groupBy("room").agg(F.max("room_pos").alias("_last"))
    spans = sessions.join(last, on="room", how="inner").select(
        "room",
        F.col("member").alias("recipient"),
        F.col("_open.seq").alias("join_seq"),
        F.col("_close.seq").alias("quit_seq"),
        F.explode(
            F.sequence(
                number_bucket(F.col("_open.pos"), bucket_width),
                number_bucket(F.coalesce(F.col("_close.pos") - 1, F.col("_last")), bucket_width),
            )
        ).alias("_bkt"),
    )
    acting = ordered.filter(effect != "ignored").select(
        F.col("seq").alias("event_seq"),
        "room",
        F.col("member").alias("sender"),
        "effect",
        F.when(effect == "message", F.col("body")).alias("body"),
        number_bucket(F.col("room_pos"), bucket_width).alias("_bkt"),
    )
    kind = F.when(effect == "open", "join").when(effect == "close", "quit").otherwise("message")
    present = (F.col("join_seq") <= F.col("event_seq")) & (
        F.col("quit_seq").isNull() | (F.col("event_seq") < F.col("quit_seq"))
    )
    fanned = acting.join(spans, on=["room", "_bkt"], how="inner").filter(present & (F.col("recipient") != F.col("sender")))
    fanned = fanned.select("event_seq", "room", "sender", "recipient", kind.alias("kind"), "body")
    acks = acting.filter(effect != "close").select(
        "event_seq", "room", "sender", F.col("sender").alias("recipient"), F.lit("ack").alias("kind"), "body"
    )
    return fanned.unionByName(acks)


def fan_out_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries of the log. The classified, room-ordered events feed three branches
    (sessions, room ends and the events that act), so they are checkpointed once instead of being
    recomputed."""
    shared_dir(spark)
    ordered = with_room_order(classify_events(load_events(spark, data_dir))).checkpoint(eager=True)
    return deliveries(ordered)


def room_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: events, accepted and ignored messages, ignored joins and quits, deliveries of
    messages to other present members, and the peak number of members present."""
    classified = classify_events(load_events(spark, data_dir))
    change = F.when(F.col("effect") == "open", 1).when(F.col("effect") == "close", -1).otherwise(0)
    counted = running_sums(classified, ["room"], ["seq"], number_bucket(F.col("seq"), SEQ_BUCKET), {"present": change})
    effect, action = F.col("effect"), F.col("action")
    agg = counted.groupBy("room").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(effect == "message").alias("messages"),
        F.count_if((action == "message") & (effect == "ignored")).alias("ignored_messages"),
        F.count_if((action == "join") & (effect == "ignored")).alias("ignored_joins"),
        F.count_if((action == "quit") & (effect == "ignored")).alias("ignored_quits"),
        F.coalesce(F.sum(F.when(effect == "message", F.col("present") - 1)), F.lit(0)).cast("bigint").alias("deliveries"),
        F.greatest(F.max("present"), F.lit(0)).cast("bigint").alias("peak_members"),
    )
    return agg
