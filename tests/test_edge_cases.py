"""Edge cases of the query semantics, one small case each."""

from pyspark.sql import functions as F

from pedalflow.functions.numbers import with_number_columns
from pedalflow.functions.rounding import percent_2dp, ratio_2dp
from pedalflow.functions.timers import decode_request
from pedalflow.plans import chat, runs, trips
from pedalflow.streaming import feed
from tests.tables import at, write_tables


def test_two_place_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2675, 1000), (1005, 1000), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r.x for r in df.select(ratio_2dp("a", "b").alias("x")).collect()]
    assert got == [0.13, 2.68, 1.01, 0.67, 0.0, None]
    big = spark.createDataFrame([(9_000_000_000_000_000_000 // 10, 3)], "a long, b long")
    assert big.select(percent_2dp("a", "b").alias("x")).first().x == 3.0e19


def test_payload_classification(spark):
    # Made-up payloads for the test, including deliberately malformed numbers.
    cases = {
        "7": ("integer", 7, None), " +7\t": ("integer", 7, None), "-0": ("integer", 0, None),
        "9223372036854775807": ("integer", 9223372036854775807, None),
        "9223372036854775808": ("invalid", None, None), "1_000": ("invalid", None, None),
        "１２": ("invalid", None, None), "0x1F": ("invalid", None, None), "NaN": ("invalid", None, None),
        "": ("invalid", None, None), "1,5": ("invalid", None, None),
        "3.0": ("real", None, 3.0), ".5": ("real", None, 0.5), "5.": ("real", None, 5.0), "1e3": ("real", None, 1000.0),
        "-2.5E-1": ("real", None, -0.25),
    }
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    got = {r.payload: (r.kind, r.int_value, r.real_value) for r in with_number_columns(df).collect()}
    assert got == cases


def test_timer_decoding(spark):
    # Made-up timer payloads for the test.
    cases = {
        "clients/uno,4,one, two": ("clients/uno", 4, "one, two", True),
        "clients/uno,4,": ("clients/uno", 4, "", True),
        "clients/uno,4": (None, None, None, False),
        ",4,x": (None, None, None, False),
        "clients/uno,-4,x": (None, None, None, False),
        "clients/uno,1.5,x": (None, None, None, False),
        "clients/uno, 4,x": (None, None, None, False),
        "clients/uno,99999999999999999999,x": (None, None, None, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "payload string").withColumn("r", decode_request(F.col("payload")))
    got = {r.payload: (r.r.target, r.r.delay_s, r.r.body, r.r.valid) for r in df.collect()}
    assert got == cases


def msg(seq, topic, payload):
    return dict(seq=seq, ts=at(seq), site=0, topic=topic, payload=payload, qos=0, retain=False)


def test_relay_never_feeds_itself(spark, tmp_path):
    folder = write_tables(spark, messages=[msg(1, "clients/test", "x"), msg(2, "a/b", ""), msg(2, "a/b", ""), msg(3, "a", "y")])
    out = feed.relay_messages(spark, folder, topic_filter="#", out_dir=str(tmp_path / "r"))
    assert sorted((r.seq, r.topic, r.payload) for r in out.collect()) == [(2, "clients/test", ""), (3, "clients/test", "y")]


def test_merge_end_markers(spark):
    rows = [dict(producer=0, seq=1, value=3), dict(producer=0, seq=2, value=-1), dict(producer=0, seq=3, value=1),
            dict(producer=1, seq=1, value=-2), dict(producer=1, seq=2, value=5), dict(producer=1, seq=3, value=-1)]
    folder = write_tables(spark, runs=rows)
    assert [r.value for r in runs.merge_sorted_runs(spark, folder).orderBy("position").collect()] == [3, 5]
    assert runs.merge_safe_prefix(spark, folder).count() == 2
    status = {r.producer: r for r in runs.producer_status(spark, folder).collect()}
    assert status[0].strays == 1 and status[0].values == 1 and status[1].empty_slots == 1 and status[1].ended
    blocked = write_tables(spark, runs=rows + [dict(producer=2, seq=1, value=-2)])
    assert runs.merge_safe_prefix(spark, blocked).count() == 0


def test_producer_status_order_and_gaps(spark):
    rows = [dict(producer=4, seq=1, value=2), dict(producer=4, seq=2, value=1), dict(producer=4, seq=5, value=9)]
    status = runs.producer_status(spark, write_tables(spark, runs=rows)).first()
    assert (status.ascending, status.first_value, status.last_value, status.missing_slots, status.ended) == (False, 2, 9, 2, False)


def test_chat_ignores_strays(spark):
    # Made-up chat events for the test.
    acts = [(1, 1, "quit"), (2, 1, "join"), (3, 1, "join"), (4, 2, "message"), (5, 1, "quit"), (6, 1, "quit"), (7, 1, "join")]
    rows = [dict(seq=s, ts=at(s), room=3, member=m, action=a, body="made-up text" if a == "message" else None) for s, m, a in acts]
    folder = write_tables(spark, room_events=rows)
    sessions = sorted((r.join_seq, r.quit_seq) for r in chat.presence_sessions(spark, folder).collect())
    assert sessions == [(2, 5), (7, None)]
    activity = chat.room_activity(spark, folder).first()
    assert (activity.ignored_joins, activity.ignored_quits, activity.ignored_messages, activity.peak_members) == (1, 2, 1, 1)


def test_null_station_never_an_extreme(spark):
    rows = [dict(trip_id=i, source_file="201903_rides.json", ageRange=1, idplug_station=None if i < 5 else 8, travel_time=10,
                 unplug_hourTime=at(0)) for i in range(7)]
    folder = write_tables(spark, bike_trips=rows)
    counts = {r.idplug_station: r.trips for r in trips.arrivals_by_station(spark, folder).collect()}
    assert counts == {None: 5, 8: 2}
    assert {r.extreme: r.station for r in trips.arrival_station_extremes(spark, folder).collect()} == {"most": 8, "least": 8}
