"""Thermometers against their neighbours, on readings made up for the tests."""

import random

from pedalflow.plans.sensors import sensor_drift
from pedalflow.plans.sql import reference_sql
from tests.compare import assert_same
from tests.tables import at, write_tables


def reading(seq: int, seconds: float, sensor: str, payload: str, site: int = 1) -> dict:
    return dict(seq=seq, ts=at(seconds), site=site, topic=f"temperature{sensor}", payload=payload, qos=0, retain=False)


def test_age_and_order_of_neighbours(spark):
    rows = [
        reading(1, 0, "/a", "10"), reading(2, 0, "/b", "20"),  # equal times: only b sees a
        reading(3, 600, "/b", "30"),  # a is ten minutes old and still counts
        reading(4, 1200.000001, "/a", "40"),  # b is a moment too old
        reading(5, 1300, "/a", "n/a"), reading(6, 1300, "/c", "7", site=2),
    ]
    out = sensor_drift(spark, write_tables(spark, messages=rows)).collect()
    assert [(r.site, r.sensor, r.readings, r.mean_value, r.peer_mean) for r in out] == [(1, "b", 2, 25.0, 10.0)]


def test_equals_plain_comparison(spark):
    rng = random.Random(4)
    rows = [
        reading(i, rng.choice((rng.randrange(0, 200000), rng.randrange(86000, 87000, 20))), rng.choice(("", "/a", "/b", "/b/raw")),
                rng.choice(("19", " 20.5 ", "2e1", "", "x")), rng.choice((1, 1, 1, 2)))
        for i in range(700)
    ]
    folder = write_tables(spark, messages=rows + rows[::7])
    assert_same(sensor_drift(spark, folder), folder, reference_sql("sensor_drift"))
    assert_same(sensor_drift(spark, folder, bucket_seconds=60), folder, reference_sql("sensor_drift"))


def test_no_messages(spark):
    assert sensor_drift(spark, write_tables(spark, messages=[])).isEmpty()
