"""The chat server as a stream job: every delivery written once, and corrected if an event comes late.

An event counts at its ``seq``. Each micro-batch delivers the events of a room from its earliest new one
on, and these deliveries replace what was written from there on before. Whether a member was present at
that place follows from the member's last join or quit before it, so input in order costs its own events
and one row for each member's moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.plans.chat import DELIVERY_COLUMNS, classify_events, deliveries, with_room_order
from pedalflow.session import run_folder, shared_dir
from pedalflow.sources.schemas import ROOM_EVENTS
from pedalflow.sources.streams import read_table_stream
from pedalflow.streaming.runner import BatchOutput, not_replaced, run_batches

MOVES = "room bigint, member bigint, seq bigint, action string"
STARTS = "room bigint, start bigint"
DELIVERIES = "event_seq bigint, room bigint, sender bigint, recipient bigint, kind string, body string"


def chat_server(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read room events as a stream and write every delivery, acknowledgement and announcement once.

    ``deliveries`` in ``out_dir`` holds what each micro-batch wrote. Returns the deliveries that stand,
    which do not depend on the order in which events arrived."""
    shared_dir(spark)
    out_dir = out_dir or run_folder(spark, "chat_server")
    events = read_table_stream(spark, data_dir, "room_events", max_files_per_trigger).dropDuplicates(["seq"])

    def step(rows: DataFrame, output: BatchOutput) -> None:
        output.write("events", rows.sortWithinPartitions("room", "seq"))
        output.write("moves", rows.where(F.col("action").isin("join", "quit")))
        output.write("starts", rows.groupBy("room").agg(F.min("seq").alias("start")))
        starts = output.written("starts")
        again = output.rows("events").drop("batch").join(starts, "room").where("seq >= start").drop("start")
        # The last move of each member before the start; those who had joined enter the batch as carried joins.
        earlier = output.rows("moves").join(starts, "room").where("seq < start").groupBy("room", "member")
        present = earlier.agg(F.max(F.struct("seq", "action")).alias("last")).where("last.action = 'join'")
        carried = present.select("room", "member", "last.seq", F.lit("join").alias("action"))
        todo = rows.unionByName(again).unionByName(carried, allowMissingColumns=True)
        # Sessions, room ends and deliveries all read the classified events: checkpoint them once.
        classified = with_room_order(classify_events(todo)).checkpoint(eager=True)
        output.write("deliveries", deliveries(classified).join(starts, "room").where("event_seq >= start"))

    tables = {"events": ROOM_EVENTS, "moves": MOVES, "starts": STARTS, "deliveries": DELIVERIES}
    output = run_batches(events, out_dir, tables, step)
    return not_replaced(output.rows("deliveries"), output.rows("starts"), "event_seq", ["room"]).select(*DELIVERY_COLUMNS)
