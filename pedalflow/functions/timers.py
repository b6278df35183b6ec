"""Timer requests: the payload ``target,delay_seconds,body`` on topic 'clients/timeout'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMER_TOPIC = "clients/timeout"
# The delay field: unsigned ASCII digits, nothing else (no sign, blanks or fraction).
DELAY_PATTERN = r"^[0-9]+\z"


def decode_request(payload: Column) -> Column:
    """A struct (target, delay_s, body, valid) from a request payload.

    The payload splits at its first two commas; the body keeps any further commas. Invalid
    requests (fewer than two commas, empty target, bad or out-of-range delay) get null fields.
    """
    parts = F.split(payload, ",", 3)
    target, delay_text, body = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    delay = F.when(delay_text.rlike(DELAY_PATTERN), delay_text.try_cast("bigint"))
    valid = (F.size(parts) == 3) & (target != F.lit("")) & delay.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(
        F.when(valid, target).alias("target"),
        F.when(valid, delay).alias("delay_s"),
        F.when(valid, body).alias("body"),
        valid.alias("valid"),
    )


def encode_request(target: Column, delay_s: Column, body: Column) -> Column:
    """The payload ``target,delay,body`` with the delay in plain decimal."""
    return F.concat(target, F.lit(","), delay_s.cast("string"), F.lit(","), body)


def due_time(ts: Column, delay_s: Column) -> Column:
    """``ts`` plus ``delay_s`` seconds; null when the sum leaves the timestamp range."""
    micros = F.try_add(F.unix_micros(ts), F.try_multiply(delay_s, F.lit(1_000_000)))
    return F.when(micros.isNotNull(), F.timestamp_micros(micros))


def timer_requests(messages: DataFrame) -> DataFrame:
    """Decode the requests among ``messages`` (already one row per seq)."""
    decoded = messages.filter(F.col("topic") == TIMER_TOPIC).withColumn("req", decode_request(F.col("payload")))
    return decoded.select(
        "seq", "ts", "req.target", "req.delay_s", "req.body", "req.valid"
    )
