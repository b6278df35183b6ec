"""Stream jobs over the message feed: ingest, relay, running sensor means and the number study.

Each job reads the feed as a stream with a declared schema, drops repeated deliveries with the
state store (``dropDuplicates`` on ``seq``; with a RocksDB state store provider this state scales
beyond memory), writes to a checkpointed sink, and returns the stored result read back as a batch
DataFrame. Running a job again on the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.numbers import integer_value, is_prime, trimmed, with_number_columns
from pedalflow.functions.topics import is_temperature_topic, sensor_of, topic_matches
from pedalflow.plans.messages import NUMBER_KINDS, NUMBERS_TOPIC
from pedalflow.session import run_folder
from pedalflow.sources.schemas import MESSAGES
from pedalflow.sources.streams import read_table_stream
from pedalflow.streaming.runner import drain, run_batches

RELAY_TOPIC = "clients/test"


def distinct_messages(stream: DataFrame) -> DataFrame:
    """Keep the first delivery of each ``seq``, whenever a copy arrives."""
    return stream.dropDuplicates(["seq"])


def ingest_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Store one row per distinct message, columns unchanged, in a Parquet table."""
    out_dir = out_dir or run_folder(spark, "ingest_messages")
    stream = distinct_messages(read_table_stream(spark, data_dir, "messages", max_files_per_trigger))
    drain(stream.writeStream.format("parquet").option("path", f"{out_dir}/messages").outputMode("append"), f"{out_dir}/_checkpoint")
    return spark.read.schema(MESSAGES).parquet(f"{out_dir}/messages")


def relay(messages: DataFrame, topic_filter: str, out_dir: str) -> DataFrame:
    """Republish a stream of messages matching ``topic_filter`` under topic 'clients/test'; returns what is stored.

    Payloads may be strings or bytes and are never read, so every byte stays as it is. Messages already on
    the output topic are skipped, so the relay never feeds itself."""
    topic = F.col("topic")
    relayed = distinct_messages(messages.filter(topic_matches(topic, topic_filter) & (topic != RELAY_TOPIC)))
    relayed = relayed.select("seq", "ts", F.lit(RELAY_TOPIC).alias("topic"), "payload")
    drain(relayed.writeStream.format("parquet").option("path", f"{out_dir}/relayed").outputMode("append"), f"{out_dir}/_checkpoint")
    return messages.sparkSession.read.schema(relayed.schema).parquet(f"{out_dir}/relayed")


def relay_messages(
    spark: SparkSession, data_dir: str, topic_filter: str = "temperature/#", out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stored feed, relayed as text."""
    return relay(read_table_stream(spark, data_dir, "messages", max_files_per_trigger), topic_filter, out_dir or run_folder(spark, "relay_messages"))


SENSOR_TOTALS = "sensor string, readings bigint, total decimal(38,0)"


def sensor_running_mean(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean of the integer readings of each temperature sensor since the feed began.

    Count and sum live in the state store. Each micro-batch writes the sensors it changed; a sensor's row
    with the most readings is the current one."""
    out_dir = out_dir or run_folder(spark, "sensor_running_mean")
    temps = read_table_stream(spark, data_dir, "messages", max_files_per_trigger).filter(is_temperature_topic(F.col("topic")))
    readings = distinct_messages(temps).select(
        sensor_of(F.col("topic")).alias("sensor"), integer_value(trimmed(F.col("payload"))).alias("value")
    ).filter(F.col("value").isNotNull())
    # Readings are 64-bit, so their sum is kept in DECIMAL(38, 0), which cannot overflow here.
    total = F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)")
    totals = readings.groupBy("sensor").agg(F.count(F.lit(1)).alias("readings"), total.alias("total"))
    output = run_batches(totals, out_dir, {"totals": SENSOR_TOTALS}, lambda rows, out: out.write("totals", rows), output_mode="update")
    latest = output.rows("totals").groupBy("sensor").agg(F.max(F.struct("readings", "total")).alias("t"))
    return latest.select("sensor", "t.readings", (F.col("t.total").cast("double") / F.col("t.readings")).alias("mean_value"))


def number_study(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Integers, reals and invalid payloads on topic 'numbers': counts, distinct values, primes.

    The classified messages are appended to ``numbers`` in ``out_dir``, by kind: its folder
    ``kind=invalid`` holds the rejected payloads. The study aggregates what is stored."""
    out_dir = out_dir or run_folder(spark, "number_study")
    nums = read_table_stream(spark, data_dir, "messages", max_files_per_trigger).filter(F.col("topic") == NUMBERS_TOPIC)
    typed = with_number_columns(distinct_messages(nums))
    real = F.when(F.col("real_value") == 0, F.lit(0.0)).otherwise(F.col("real_value"))
    rejected = F.when(F.col("kind") == "invalid", F.col("payload"))
    rows = typed.select("seq", "int_value", real.alias("real_value"), is_prime(F.col("int_value")).alias("is_prime"), rejected.alias("payload"), "kind")
    drain(rows.writeStream.format("parquet").partitionBy("kind").option("path", f"{out_dir}/numbers"), f"{out_dir}/_checkpoint")
    return summarize_numbers(spark.read.schema(rows.schema).parquet(f"{out_dir}/numbers"))


def summarize_numbers(rows: DataFrame) -> DataFrame:
    """Per kind: messages, distinct values (null for invalid) and primes (integers only)."""
    values = rows.groupBy("kind", "int_value", "real_value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("is_prime"), F.lit(False))).alias("prime")
    )
    cols = []
    for k in NUMBER_KINDS:
        mine = F.col("kind") == k
        cols += [
            F.coalesce(F.sum(F.when(mine, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{k}_messages"),
            F.count_if(mine).alias(f"{k}_distinct"),
            F.coalesce(F.sum(F.when(mine & F.col("prime"), F.col("n"))), F.lit(0)).cast("bigint").alias(f"{k}_primes"),
        ]
    agg = values.agg(*cols)
    rows_out = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("kind"),
                    F.col(f"{k}_messages").alias("messages"),
                    (F.col(f"{k}_distinct") if k != "invalid" else F.lit(None).cast("bigint")).alias("distinct_values"),
                    (F.col(f"{k}_primes") if k == "integer" else F.lit(None).cast("bigint")).alias("primes"),
                )
                for k in NUMBER_KINDS
            ]
        )
    )
    return agg.select(rows_out.alias("r")).select("r.*")
