"""The forecast's error against the plain yearly mean, and that the future has no part in it."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pedalflow.plans.station_planning import departure_forecast
from tests.conftest import data_root
from tests.tables import write_tables

START = dt.datetime(2019, 1, 1)


def trip(i: int, when: dt.datetime, station: int | None) -> dict:
    return dict(trip_id=i, source_file=f"2019{when.month:02d}_rides.json", ageRange=3, idunplug_station=station, idplug_station=1,
                travel_time=600, unplug_hourTime=when)


def error(rows, predicted) -> float:
    return sum((predicted(r) - r.actual) ** 2 for r in rows) / len(rows)


def test_forecast_learns_weekdays(spark):
    rng, trips = random.Random(8), []
    for day in range(365):
        when = START + dt.timedelta(days=day)
        for _ in range(12 if when.weekday() < 5 else 2):
            trips.append(trip(len(trips), when + dt.timedelta(hours=rng.choice((8, 8, 8, 17, 17, 12))), rng.choice((1, 1, 1, 2))))
    trips.append(trip(-1, dt.datetime(2019, 12, 5), 99))  # a station without any departure before
    trips.append(trip(-2, dt.datetime(2019, 3, 5), None))
    rows = departure_forecast(spark, write_tables(spark, bike_trips=trips)).collect()
    assert len(rows) == 2 * 744 and all(r.predicted >= 0 for r in rows)
    mean = {}
    for t in trips:
        if t["unplug_hourTime"].month < 12:
            key = (t["idunplug_station"], t["unplug_hourTime"].hour)
            mean[key] = mean.get(key, 0) + 1 / 334
    # The rates that the trips above are drawn from: no forecast can do better but by luck.
    true = lambda r: (12 if r.hour.weekday() < 5 else 2) * {8: 3, 17: 2, 12: 1}.get(r.hour.hour, 0) / 6 * {1: 3, 2: 1}[r.station] / 4
    best, plain = error(rows, true), error(rows, lambda r: mean.get((r.station, r.hour.hour), 0))
    assert best < plain and error(rows, lambda r: r.predicted) < best + 0.1 * (plain - best)

    without = write_tables(spark, bike_trips=[t for t in trips if t["unplug_hourTime"].month < 12])
    again = {(r.station, r.hour): r for r in departure_forecast(spark, without).collect()}
    assert all(abs(again[r.station, r.hour].predicted - r.predicted) < 1e-9 for r in rows)
    assert sum(r.actual for r in again.values()) == 0 < sum(r.actual for r in rows)


def test_forecast_of_stored_trips_is_complete(spark):
    out = departure_forecast(spark, os.path.join(data_root(), "odd"))
    assert out.where("predicted IS NULL OR isnan(predicted) OR predicted < 0").isEmpty()
    assert out.groupBy("station").count().where(F.col("count") != 744).isEmpty()


def test_no_or_few_trips(spark):
    assert departure_forecast(spark, write_tables(spark, bike_trips=[])).isEmpty()
    late = departure_forecast(spark, write_tables(spark, bike_trips=[trip(1, dt.datetime(2019, 11, 20, 5), 4)]))
    assert late.count() == 744 and late.where("predicted IS NULL OR isnan(predicted)").isEmpty()
