"""Batch queries over the publish/subscribe feed ``messages``.

A delivery repeated with the same ``seq`` is a copy of one message, so every query filters first
(filters on topic reach the Parquet scan) and then keeps one row per ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.numbers import is_prime, with_number_columns
from pedalflow.functions.timers import TIMER_TOPIC, due_time, encode_request, timer_requests
from pedalflow.functions.topics import is_temperature_topic, sensor_of, topic_in, topic_matches
from pedalflow.sources.tables import read_table

NUMBERS_TOPIC = "numbers"
HUMIDITY_TOPIC = "humidity"
MESSAGE_COLUMNS = ("seq", "ts", "site", "topic", "payload")
NUMBER_KINDS = ("integer", "real", "invalid")


def messages_where(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """One row per message (by ``seq``) among those meeting ``condition``, with the columns the
    queries use. Deliveries sharing a ``seq`` are identical copies, so a hash ``distinct`` over
    those columns keeps one of each without the sort that a keyed de-duplication of string
    columns needs."""
    df = read_table(spark, data_dir, "messages")
    if condition is not None:
        df = df.filter(condition)
    return df.select(*MESSAGE_COLUMNS).distinct()


def epoch_window_start(ts: Column, width_seconds: int) -> Column:
    """Start of the half-open, epoch-aligned window of ``width_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_seconds * 1_000_000)))


def filter_topics_exact(spark: SparkSession, data_dir: str, topics: Sequence[str] = ("numbers", "humidity")) -> DataFrame:
    return messages_where(spark, data_dir, topic_in(F.col("topic"), list(topics))).select(*MESSAGE_COLUMNS)


def filter_topics_wildcard(spark: SparkSession, data_dir: str, topic_filter: str = "temperature/#") -> DataFrame:
    return messages_where(spark, data_dir, topic_matches(F.col("topic"), topic_filter)).select(*MESSAGE_COLUMNS)


def sensor_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    temps = messages_where(spark, data_dir, is_temperature_topic(F.col("topic")))
    return temps.select("seq", "ts", sensor_of(F.col("topic")).alias("sensor"), "payload")


def number_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages on topic 'numbers' with ``kind``, ``int_value`` and ``real_value``."""
    return with_number_columns(messages_where(spark, data_dir, F.col("topic") == NUMBERS_TOPIC))


def parse_integer_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    nums = number_messages(spark, data_dir)
    return nums.select("seq", F.col("int_value").alias("value"), F.col("int_value").isNull().alias("rejected"))


def classify_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_messages(spark, data_dir).select("seq", "kind", "int_value", "real_value")


def label_primes(spark: SparkSession, data_dir: str) -> DataFrame:
    ints = number_messages(spark, data_dir).filter(F.col("kind") == "integer")
    return ints.select("seq", F.col("int_value").alias("value"), is_prime(F.col("int_value")).alias("is_prime"))


def number_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind (all three kinds, 0 if absent) and per distinct integer or real value.

    One aggregation counts each distinct value; a second one, over that small aggregate, adds each
    value group to its kind's row and a zero row per kind, so the feed is scanned, de-duplicated and
    shuffled once.
    """
    nums = number_messages(spark, data_dir)
    real = F.when(F.col("real_value") == 0, F.lit(0.0)).otherwise(F.col("real_value"))
    groups = nums.groupBy("kind", "int_value", real.alias("real_value")).agg(F.count(F.lit(1)).alias("messages"))
    no_int, no_real = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    as_kind = F.struct(F.col("kind").alias("kind"), no_int.alias("int_value"), no_real.alias("real_value"), F.col("messages").alias("messages"))
    as_value = F.struct(F.col("kind").alias("kind"), F.col("int_value"), F.col("real_value"), F.col("messages"))
    rows = F.when(F.col("kind") == "invalid", F.array(as_kind)).otherwise(F.array(as_kind, as_value))
    expanded = groups.select(F.explode(rows).alias("r")).select("r.*")
    zeros = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in NUMBER_KINDS])).alias("kind")).select(
        "kind", no_int.alias("int_value"), no_real.alias("real_value"), F.lit(0).cast("bigint").alias("messages")
    )
    merged = expanded.unionByName(zeros).groupBy("kind", "int_value", "real_value").agg(
        F.sum("messages").cast("bigint").alias("messages")
    )
    return merged.select("kind", "int_value", "real_value", "messages")


def number_window_counts(spark: SparkSession, data_dir: str, width_seconds: int = 3600) -> DataFrame:
    """Integers, reals, invalid payloads and primes per epoch-aligned hour of event time."""
    nums = number_messages(spark, data_dir).withColumn("window_start", epoch_window_start(F.col("ts"), width_seconds))
    prime = F.coalesce(is_prime(F.col("int_value")), F.lit(False))
    return nums.groupBy("window_start").agg(
        F.count_if(F.col("kind") == "integer").alias("integers"),
        F.count_if(F.col("kind") == "real").alias("reals"),
        F.count_if(F.col("kind") == "invalid").alias("invalid"),
        F.count_if(prime).alias("primes"),
    )


def temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature messages as typed readings: sensor, number kind and value as a double."""
    temps = with_number_columns(messages_where(spark, data_dir, is_temperature_topic(F.col("topic"))))
    value = F.coalesce(F.col("int_value").cast("double"), F.col("real_value"))
    return temps.select("seq", "ts", "site", sensor_of(F.col("topic")).alias("sensor"), "kind", value.alias("value"))


def decode_timer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return timer_requests(messages_where(spark, data_dir, F.col("topic") == TIMER_TOPIC))


def encode_timer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid requests, decoded, formatted back into payloads on the timer topic."""
    valid = decode_timer_requests(spark, data_dir).filter(F.col("valid"))
    return valid.select(
        "seq", F.lit(TIMER_TOPIC).alias("topic"), encode_request(F.col("target"), F.col("delay_s"), F.col("body")).alias("payload")
    )


def release_due(requests: DataFrame, as_of: Column) -> DataFrame:
    """Valid decoded requests whose due time (request time plus delay) is at or before ``as_of``."""
    due = requests.filter(F.col("valid")).withColumn("due_ts", due_time(F.col("ts"), F.col("delay_s")))
    due = due.filter(F.col("due_ts") <= as_of)
    return due.select(F.col("seq").alias("request_seq"), "due_ts", F.col("target").alias("topic"), F.col("body").alias("payload"))


def delayed_release(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Messages the timer requests ask to publish, released once due at ``as_of``.

    ``as_of`` defaults to the latest event time in the feed, evaluated as a scalar subquery.
    """
    if as_of is None:
        limit = read_table(spark, data_dir, "messages").select(F.max("ts")).scalar()
    else:
        limit = F.lit(as_of).cast("timestamp")
    return release_due(decode_timer_requests(spark, data_dir), limit)
