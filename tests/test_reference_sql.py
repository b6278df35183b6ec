"""Every query with a reference statement equals that statement run by DuckDB on the same tables."""

import os

import pytest

from pedalflow.plans import bridge_service, bridges, chat, chat_reports, messages, runs, sensors, station_planning, trips
from pedalflow.plans.sql import available, reference_sql
from pedalflow.streaming import sql as stream_sql
from pedalflow.streaming import chat as chat_stream
from pedalflow.streaming import feed, merge, services
from tests.compare import assert_same
from tests.conftest import data_root

MODULES = [trips, station_planning, messages, sensors, runs, bridges, bridge_service, chat, chat_reports, feed, services, chat_stream, merge]
BATCH_ONLY_ODD = {"ingest_messages", "relay_messages", "sensor_running_mean", "timer_service", "humidity_gate_service",
                  "temperature_monitor", "chat_server", "merge_runs_stream"}


def query(name):
    for module in reversed(MODULES):
        fn = getattr(module, name, None)
        if fn is not None and callable(fn):
            return fn
    raise KeyError(name)


def statement(name):
    return stream_sql.reference_sql(name) if name in stream_sql.available() else reference_sql(name)


ALL = available() + stream_sql.available()


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sf001(spark, name):
    folder = os.path.join(data_root(), "sf0.01")
    assert_same(query(name)(spark, folder), folder, statement(name))


@pytest.mark.parametrize("name", [n for n in ALL if n not in BATCH_ONLY_ODD])
def test_matches_reference_odd(spark, name):
    folder = os.path.join(data_root(), "odd")
    assert_same(query(name)(spark, folder), folder, statement(name))
