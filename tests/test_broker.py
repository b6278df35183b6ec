"""Routing of messages against a plain matcher that tries every filter on every topic."""

import random

from pedalflow.plans.broker import match_topics, route_messages
from tests.test_properties import FILTERS, TOPICS, mqtt_reference


def test_topics_find_all_their_filters(spark):
    rng = random.Random(6)
    levels = ["a", "b", "", "+", "c"]
    topics = TOPICS + ["/".join(rng.choice(levels) for _ in range(rng.randint(1, 5))) for _ in range(150)] + ["a/" * 2000 + "b", None]
    filters = FILTERS + ["/".join(rng.choice(levels) for _ in range(rng.randint(1, 5))) + rng.choice(("", "", "/#")) for _ in range(150)]
    filters += ["a/" * 8 + "#", "", "/", None]
    got = match_topics(spark.createDataFrame([(t,) for t in topics], "topic string"), spark.createDataFrame([(f,) for f in filters], "filter string"))
    want = {(t, f) for t in topics for f in filters if t is not None and f is not None and mqtt_reference(t, f)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_one_delivery_per_client(spark):
    sent = [(i % 90, None, "a/b" if i % 3 else "x", "", "other") for i in range(100)]
    messages = spark.createDataFrame(sent, "seq long, ts timestamp, topic string, payload string, client string")
    wanted = [(1, "a/+"), (1, "a/#"), (1, "a/+"), (2, "#"), (3, "nothing/here"), (None, "#"), (4, None)]
    rows = route_messages(messages, spark.createDataFrame(wanted, "client long, filter string")).collect()
    assert sorted((r.seq, r.client) for r in rows) == sorted([(i, 1) for i in range(90) if i % 3] + [(i, 2) for i in range(90)])
    assert route_messages(messages, spark.createDataFrame([], "client long, filter string")).isEmpty()
    assert route_messages(messages.limit(0), spark.createDataFrame(wanted, "client long, filter string")).isEmpty()
