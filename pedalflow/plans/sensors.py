"""Temperature statistics per event-time window and the humidity gate, in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.numbers import numeric_reading
from pedalflow.functions.topics import is_temperature_topic, sensor_of
from pedalflow.operators.scan import latest_before, time_bucket
from pedalflow.plans.messages import HUMIDITY_TOPIC, epoch_window_start, messages_where

DEFAULT_GATE_SENSOR = "temperature/site0/t0"


def numeric_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, ts, site, sensor, value) for temperature messages whose payload is a number."""
    temps = messages_where(spark, data_dir, is_temperature_topic(F.col("topic")))
    readings = temps.select("seq", "ts", "site", sensor_of(F.col("topic")).alias("sensor"), numeric_reading(F.col("payload")).alias("value"))
    return readings.filter(F.col("value").isNotNull())


def window_stats(readings: DataFrame, width_seconds: int, per_sensor: bool = True, overall: bool = False) -> DataFrame:
    """Readings, min, max and mean per epoch-aligned window; per sensor, overall, or both.

    With both, each reading is emitted twice (under its sensor and under a null sensor) so one
    aggregation produces both levels.
    """
    start = epoch_window_start(F.col("ts"), width_seconds)
    rows = readings.withColumn("window_start", start)
    if per_sensor and overall:
        rows = rows.withColumn("sensor", F.explode(F.array(F.col("sensor"), F.lit(None).cast("string"))))
    groups = ["window_start", "sensor"] if per_sensor else ["window_start"]
    agg = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_seconds * 1_000_000))
    cols = ["window_start", end.alias("window_end")] + (["sensor"] if per_sensor else [])
    return agg.select(*cols, "readings", "min_value", "max_value", "mean_value")


def sensor_window_stats(spark: SparkSession, data_dir: str, width_seconds: int = 5) -> DataFrame:
    return window_stats(numeric_temperatures(spark, data_dir), width_seconds)


def all_sensors_window_stats(spark: SparkSession, data_dir: str, width_seconds: int = 5) -> DataFrame:
    return window_stats(numeric_temperatures(spark, data_dir), width_seconds, per_sensor=False)


def gate_signal(topic, value, sensor_topic: str, k0: float):
    """True where a thermometer reading opens the gate, False where it closes it, else null."""
    is_temp = topic == sensor_topic
    return F.when(is_temp & (value > k0), F.lit(True)).when(is_temp & (value < k0), F.lit(False))


def gate_closer(topic, value, k1: float):
    """True for a humidity reading above ``k1``: passed, and then the gate closes."""
    return F.when((topic == HUMIDITY_TOPIC) & (value > k1), F.lit(True))


def gate_passes(rows: DataFrame, sensor_topic: str, k0: float, k1: float, bucket_seconds: int = 60) -> DataFrame:
    """Add ``passes``: the humidity readings among (seq, ts, topic, value) rows that pass the gate.

    The gate starts closed; a thermometer reading above ``k0`` opens it, below ``k0`` closes it,
    equal changes nothing. Humidity while open is passed; above ``k1`` it is passed and then
    closes the gate. So a humidity reading passes exactly when the latest deciding thermometer
    reading before it opened the gate and no humidity above ``k1`` came between the two. Both
    "latest before" values come from a bucketed scan in (ts, seq) order, so the single global
    order is processed in parallel slices of ``bucket_seconds``.
    """
    topic, value = F.col("topic"), F.col("value")
    scanned = latest_before(
        rows.withColumn("_all", F.lit(0)),
        ["_all"],
        ["ts", "seq"],
        time_bucket(F.col("ts"), bucket_seconds),
        {"_gate": gate_signal(topic, value, sensor_topic, k0), "_closer": gate_closer(topic, value, k1)},
    )
    gate, closer = F.col("_gate"), F.col("_closer")
    open_now = gate.isNotNull() & gate["v"] & (closer.isNull() | (closer["o"] < gate["o"]))
    passes = (topic == HUMIDITY_TOPIC) & open_now
    return scanned.withColumn("passes", passes).drop("_all", "_gate", "_closer")


def gate_humidity(rows: DataFrame, sensor_topic: str, k0: float, k1: float, bucket_seconds: int = 60) -> DataFrame:
    """Humidity readings passed by the gate, from (seq, ts, site, topic, value) rows."""
    passed = gate_passes(rows, sensor_topic, k0, k1, bucket_seconds).filter(F.col("passes"))
    return passed.select("seq", "ts", "site", F.col("value").alias("humidity"))


def gate_readings(messages: DataFrame, sensor_topic: str) -> DataFrame:
    """(seq, ts, site, topic, value) of numeric readings on the gate's two topics."""
    relevant = messages.filter(F.col("topic").isin(sensor_topic, HUMIDITY_TOPIC))
    rows = relevant.select("seq", "ts", "site", "topic", numeric_reading(F.col("payload")).alias("value"))
    return rows.filter(F.col("value").isNotNull())


def gated_humidity(
    spark: SparkSession,
    data_dir: str,
    sensor_topic: str = DEFAULT_GATE_SENSOR,
    k0: float = 25,
    k1: float = 70,
) -> DataFrame:
    relevant = messages_where(spark, data_dir, F.col("topic").isin(sensor_topic, HUMIDITY_TOPIC))
    return gate_humidity(gate_readings(relevant, sensor_topic), sensor_topic, k0, k1)


def sensor_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Silences of each temperature sensor: consecutive numeric readings, in (ts, seq) order, more
    than ``min_gap_seconds`` apart. The previous reading of each sensor comes from a bucketed scan,
    so a sensor with a very long history is still processed in parallel slices of time."""
    readings = numeric_temperatures(spark, data_dir)
    scanned = latest_before(
        readings, ["sensor"], ["ts", "seq"], time_bucket(F.col("ts"), bucket_seconds), {"prev": F.col("ts")}
    )
    gap_us = F.unix_micros("ts") - F.unix_micros(F.col("prev")["v"])
    gaps = scanned.filter(F.col("prev").isNotNull() & (gap_us > F.lit(min_gap_seconds * 1_000_000)))
    return gaps.select(
        "sensor",
        F.col("prev")["v"].alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (gap_us / 1e6).alias("gap_seconds"),
    )


def sensor_drift(spark: SparkSession, data_dir: str, max_age_seconds: int = 600, bucket_seconds: int = 3600) -> DataFrame:
    """Per site, sensor and UTC day: the mean reading, and the mean of what the site's other thermometers
    showed at the same moments. A lasting difference tells of a thermometer that reads too high or too low.

    A thermometer shows its latest reading, for ``max_age_seconds``. Readings at moments when no other one
    shows anything are left out. Each reading asks only the thermometers that reported in its own or the
    previous slice of that length, and a bucketed scan finds their latest readings, so the work grows with
    the readings compared and a busy site is spread over many tasks."""
    readings = numeric_temperatures(spark, data_dir)
    slot = time_bucket(F.col("ts"), max_age_seconds)
    live = readings.select("site", F.col("sensor").alias("peer"), F.explode(F.array(slot, slot + 1)).alias("slot")).distinct()
    asking = readings.withColumn("slot", slot).join(live, ["site", "slot"]).where("peer != sensor").drop("slot")
    shown = readings.select("seq", "ts", "site", F.col("sensor").alias("peer"), F.col("value").alias("shown"))
    scanned = latest_before(
        asking.unionByName(shown, allowMissingColumns=True), ["site", "peer"], ["ts", "seq"],
        time_bucket(F.col("ts"), bucket_seconds), {"latest": F.col("shown")},
    )
    age_us = F.unix_micros("ts") - F.unix_micros(F.col("latest.o.ts"))
    answers = scanned.where(F.col("sensor").isNotNull() & (age_us <= F.lit(max_age_seconds * 1_000_000)))
    compared = answers.groupBy("seq", "ts", "site", "sensor", "value").agg(F.avg("latest.v").alias("peers"))
    day = F.date_from_unix_date(time_bucket(F.col("ts"), 86400).cast("int"))
    return compared.groupBy("site", "sensor", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"), F.avg("peers").alias("peer_mean")
    )
