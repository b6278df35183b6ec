"""Chat reports on small rooms with much coming and going."""

import random

from pedalflow.plans import chat_reports
from pedalflow.plans.sql import reference_sql
from tests.compare import assert_same
from tests.tables import at, write_tables


def test_reports_of_busy_rooms(spark):
    rng = random.Random(9)
    events = [dict(seq=i * 3, ts=at(i * 400), room=rng.choice((1, 1, 1, 2)), member=rng.randint(1, 5), action=rng.choice(("join", "quit", "message", "message")),
                   body=rng.choice((None, "", " hi "))) for i in range(900)]
    folder = write_tables(spark, room_events=events + events[::7])
    assert_same(chat_reports.room_daily_activity(spark, folder), folder, reference_sql("room_daily_activity"))
    for width in (4096, 16):
        assert_same(chat_reports.catch_up_deliveries(spark, folder, width), folder, reference_sql("catch_up_deliveries"))


def test_quit_without_a_session_does_not_shorten_an_absence(spark):
    log = [(1, "join"), (2, "quit"), (4, "quit"), (6, "join")]
    events = [dict(seq=s, ts=at(s), room=1, member=1, action=a) for s, a in log]
    events += [dict(seq=0, ts=at(0), room=1, member=2, action="join")] + [dict(seq=s, ts=at(s), room=1, member=2, action="message", body="x") for s in (3, 5, 7)]
    out = chat_reports.catch_up_deliveries(spark, write_tables(spark, room_events=events))
    assert sorted((r.event_seq, r.recipient, r.join_seq) for r in out.collect()) == [(3, 1, 6), (5, 1, 6)]


def test_no_events(spark):
    folder = write_tables(spark, room_events=[])
    assert chat_reports.room_daily_activity(spark, folder).isEmpty() and chat_reports.catch_up_deliveries(spark, folder).isEmpty()
