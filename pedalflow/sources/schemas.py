"""Declared schemas of the five input tables, so that no read ever infers a schema."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


BIKE_TRIPS = _schema(
    ("trip_id", LongType()),
    ("source_file", StringType()),
    ("user_day_code", StringType()),
    ("ageRange", LongType()),
    ("user_type", LongType()),
    ("idunplug_station", LongType()),
    ("idunplug_base", LongType()),
    ("idplug_station", LongType()),
    ("idplug_base", LongType()),
    ("travel_time", LongType()),
    ("unplug_hourTime", TimestampType()),
    ("zip_code", StringType()),
)

# A monthly export file holds the same record without the name of its own file.
MONTHLY_FILE_RECORD = StructType([f for f in BIKE_TRIPS.fields if f.name != "source_file"])

MESSAGES = _schema(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("site", LongType()),
    ("topic", StringType()),
    ("payload", StringType()),
    ("qos", IntegerType()),
    ("retain", BooleanType()),
)

RUNS = _schema(
    ("producer", LongType()),
    ("seq", LongType()),
    ("value", LongType()),
)

CROSSINGS = _schema(
    ("crossing_id", LongType()),
    ("bridge", LongType()),
    ("entity", LongType()),
    ("kind", StringType()),
    ("request_ts", TimestampType()),
    ("enter_ts", TimestampType()),
    ("exit_ts", TimestampType()),
)

ROOM_EVENTS = _schema(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("room", LongType()),
    ("member", LongType()),
    ("action", StringType()),
    ("body", StringType()),
)

TABLES = {
    "bike_trips": BIKE_TRIPS,
    "messages": MESSAGES,
    "runs": RUNS,
    "crossings": CROSSINGS,
    "room_events": ROOM_EVENTS,
}
