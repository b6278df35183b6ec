"""Stateful stream services: timer releases, the humidity gate and windowed temperature reports.

Event time is the messages' ``ts``, and every message counts at it however late it arrives. Nothing that
waits is written again: a request or a window is stored once with the time at which it is due, and a
micro-batch releases what lies between the latest event time before it and the latest one with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.numbers import numeric_reading
from pedalflow.functions.timers import TIMER_TOPIC, decode_request, due_time
from pedalflow.functions.topics import is_temperature_topic, sensor_of
from pedalflow.plans.messages import HUMIDITY_TOPIC, epoch_window_start
from pedalflow.plans.sensors import DEFAULT_GATE_SENSOR, gate_closer, gate_passes, gate_signal
from pedalflow.session import run_folder
from pedalflow.sources.streams import read_table_stream
from pedalflow.streaming.feed import distinct_messages
from pedalflow.streaming.runner import BatchOutput, not_replaced, run_batches

CLOCK = "latest bigint"
BEGINNING = -(1 << 62)


def advance_clock(rows: DataFrame, output: BatchOutput, ts: str = "ts") -> tuple[int, int]:
    """The latest event time before this batch and with it, in microseconds; stored for the next batch."""
    before = output.latest("clock").agg(F.max("latest")).first()[0]
    before = BEGINNING if before is None else before
    seen = rows.agg(F.max(F.unix_micros(ts))).first()[0]
    now = before if seen is None else max(before, seen)
    output.write("clock", output.spark.createDataFrame([(now,)], CLOCK))
    return before, now


TIMERS = "request_seq bigint, due_ts timestamp, topic string, payload string"
REJECTED_REQUESTS = "seq bigint, ts timestamp, payload string"


def timer_service(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hold each valid timer request until its due time has passed in event time, then publish its
    body on its target topic, once.

    Event time advances with every message of the feed. Invalid requests go to ``rejected``, valid ones
    to ``requests``, sorted by due time so that a batch reads little more than what it releases. Returns
    every released message."""
    out_dir = out_dir or run_folder(spark, "timer_service")
    feed = distinct_messages(read_table_stream(spark, data_dir, "messages", max_files_per_trigger)).select("seq", "ts", "topic", "payload")
    due = F.unix_micros("due_ts")

    def step(rows: DataFrame, output: BatchOutput) -> None:
        before, now = advance_clock(rows, output)
        decoded = rows.filter(F.col("topic") == TIMER_TOPIC).withColumn("req", decode_request(F.col("payload")))
        output.write("rejected", decoded.filter(~F.col("req.valid")))
        fresh = decoded.filter(F.col("req.valid")).select(
            F.col("seq").alias("request_seq"), due_time(F.col("ts"), F.col("req.delay_s")).alias("due_ts"),
            F.col("req.target").alias("topic"), F.col("req.body").alias("payload"),
        )
        output.write("requests", fresh.sortWithinPartitions("due_ts"))
        waiting = output.rows("requests").where(due > before).drop("batch")
        output.write("released", waiting.unionByName(output.written("requests")).where(due <= now))

    tables = {"clock": CLOCK, "rejected": REJECTED_REQUESTS, "requests": TIMERS, "released": TIMERS}
    return run_batches(feed, out_dir, tables, step).rows("released").select("request_seq", "due_ts", "topic", "payload")


GATE_ROWS = "seq bigint, ts timestamp, site bigint, topic string, value double"
FORWARDED = "seq bigint, ts timestamp, site bigint, humidity double"
JUDGED_FROM = "start timestamp"


def humidity_gate_service(
    spark: SparkSession,
    data_dir: str,
    sensor_topic: str = DEFAULT_GATE_SENSOR,
    k0: float = 25,
    k1: float = 70,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Forward humidity readings while the gate is open, as a stream.

    A reading counts at its event time however late it arrives. Each micro-batch judges all readings
    from the hour of its earliest one on, and what it forwards replaces what was forwarded from there
    on before. The gate at that hour follows from the last signals of the hours before, which are
    stored beside the readings; so input in order costs no more than its own hours. Returns every
    forwarded row as it stands."""
    out_dir = out_dir or run_folder(spark, "humidity_gate_service")
    stream = read_table_stream(spark, data_dir, "messages", max_files_per_trigger).filter(F.col("topic").isin(sensor_topic, HUMIDITY_TOPIC))
    readings = distinct_messages(stream).select(
        "seq", "ts", "site", "topic", numeric_reading(F.col("payload")).alias("value")
    ).filter(F.col("value").isNotNull())
    topic, value, reading = F.col("topic"), F.col("value"), F.struct("ts", "seq", "site", "topic", "value")

    def signals(rows: DataFrame, *keys: Column) -> DataFrame:
        """The last reading that sets the gate and the last that can close it."""
        latest = rows.groupBy(*keys).agg(
            F.max(F.when(gate_signal(topic, value, sensor_topic, k0).isNotNull(), reading)).alias("g"),
            F.max(F.when(gate_closer(topic, value, k1).isNotNull(), reading)).alias("c"),
        )
        return latest.select(F.explode(F.array("g", "c")).alias("r")).filter("r IS NOT NULL").select("r.*")

    def step(rows: DataFrame, output: BatchOutput) -> None:
        output.write("readings", rows.sortWithinPartitions("ts"))
        output.write("signals", signals(rows, F.date_trunc("hour", "ts")))
        start = rows.agg(F.date_trunc("hour", F.min("ts")).alias("start")).where("start IS NOT NULL")
        output.write("judged_from", start)
        since = output.written("judged_from").select(F.max("start")).scalar()
        again = output.rows("readings").drop("batch").filter(F.col("ts") >= since)
        before = signals(output.rows("signals").drop("batch").filter(F.col("ts") < since))
        todo = rows.unionByName(again).withColumn("_carried", F.lit(False)).unionByName(before.withColumn("_carried", F.lit(True)))
        judged = gate_passes(todo, sensor_topic, k0, k1).filter(F.col("passes") & ~F.col("_carried"))
        output.write("forwarded", judged.withColumn("humidity", F.col("value")))

    tables = {"readings": GATE_ROWS, "signals": GATE_ROWS, "judged_from": JUDGED_FROM, "forwarded": FORWARDED}
    output = run_batches(readings, out_dir, tables, step)
    return not_replaced(output.rows("forwarded"), output.rows("judged_from"), "ts").select("seq", "ts", "site", "humidity")


WINDOWS = "window_start timestamp, sensor string, readings bigint, total double, min_value double, max_value double"


def current_windows(rows: DataFrame) -> DataFrame:
    """The latest row of each window and sensor, which is the one with the most readings."""
    latest = F.max(F.struct("readings", "total", "min_value", "max_value")).alias("w")
    return rows.groupBy("window_start", "sensor").agg(latest).select("window_start", "sensor", "w.*")


def temperature_monitor(
    spark: SparkSession,
    data_dir: str,
    width_seconds: int = 5,
    allowed_lateness_s: int = 3600,
    out_dir: str | None = None,
    finish: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per window: min, max and mean temperature per sensor and over all sensors (sensor null).

    The state store keeps the aggregates. A window is written to ``windows`` once event time is
    ``allowed_lateness_s`` past its end, and until then to ``open``; a later reading adds a revised row, so
    none is ever lost. Returns the latest row of each window, with the open ones if the input has
    ended (``finish``)."""
    out_dir = out_dir or run_folder(spark, "temperature_monitor")
    stream = read_table_stream(spark, data_dir, "messages", max_files_per_trigger).filter(is_temperature_topic(F.col("topic")))
    readings = distinct_messages(stream).select(
        "ts", F.explode(F.array(sensor_of(F.col("topic")), F.lit(None).cast("string"))).alias("sensor"), numeric_reading(F.col("payload")).alias("value")
    ).filter(F.col("value").isNotNull())
    windows = readings.groupBy(epoch_window_start(F.col("ts"), width_seconds).alias("window_start"), "sensor").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.max("ts").alias("ts"),
    )
    closes = F.unix_micros("window_start") + F.lit((width_seconds + allowed_lateness_s) * 1_000_000)

    def step(rows: DataFrame, output: BatchOutput) -> None:
        before, now = advance_clock(rows, output)
        output.write("open", rows.where(closes > now).sortWithinPartitions("window_start"))
        closing = output.rows("open").where((closes > before) & (closes <= now)).drop("batch")
        output.write("windows", current_windows(closing.unionByName(rows.where(closes <= now).drop("ts"))))

    output = run_batches(windows, out_dir, {"clock": CLOCK, "open": WINDOWS, "windows": WINDOWS}, step, output_mode="update")
    rows = output.rows("windows").unionByName(output.rows("open")) if finish else output.rows("windows")
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_seconds * 1_000_000))
    return current_windows(rows).select(
        "window_start", end.alias("window_end"), "sensor", "readings", "min_value", "max_value", (F.col("total") / F.col("readings")).alias("mean_value")
    )
