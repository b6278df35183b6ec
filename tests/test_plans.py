"""Physical plans: filters and columns reach the scan, trip queries stay in the JVM, and range
joins are equi-joins on buckets."""

import os

import pytest

from pedalflow.plans import bridges, chat, messages, trips
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


TRIP_QUERIES = [
    trips.trip_count, trips.trips_by_age, trips.trip_share_by_season_age, trips.usage_extremes,
    trips.duration_share_by_age, trips.arrival_station_extremes, trips.ordered_series,
]


@pytest.mark.parametrize("query", TRIP_QUERIES, ids=lambda q: q.__name__)
def test_trip_plans_stay_in_the_jvm_and_push_down(spark, query):
    plan = plan_of(query(spark, os.path.join(data_root(), "sf0.01")))
    assert "Python" not in plan
    assert "StringStartsWith(source_file,2019)" in plan and "ReadSchema: struct<source_file:string" in plan
    assert "zip_code" not in plan and "user_day_code" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_topic_filter_reaches_the_scan(spark):
    plan = plan_of(messages.filter_topics_wildcard(spark, os.path.join(data_root(), "sf0.01")))
    assert "StringStartsWith(topic,temperature/)" in plan


@pytest.mark.parametrize("query", [bridges.interval_conflicts, chat.fan_out_messages], ids=lambda q: q.__name__)
def test_range_joins_are_bucketed_equi_joins(spark, query):
    plan = plan_of(query(spark, os.path.join(data_root(), "sf0.01")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_window_without_partition_over_raw_rows(spark):
    plan = plan_of(trips.ordered_series(spark, os.path.join(data_root(), "sf0.01")))
    assert "SinglePartition" not in plan or "HashAggregate" in plan
