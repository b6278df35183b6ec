"""Hand-worked cases: small invented inputs with results computed by hand."""

import pytest

from pedalflow.plans import bridges, chat, messages, runs, sensors, trips
from tests.tables import at, write_tables

G1 = [  # month, ageRange, arrival, departure, duration
    (1, 0, 1, 2, 600), (2, 1, 1, 3, 0), (3, 2, 2, 1, 300), (5, 3, 1, 2, 900), (6, 4, 3, 2, 1200),
    (8, 4, 1, 2, 600), (9, 5, 2, 1, 400), (12, 6, 1, 2, 2000), (12, 4, 2, 3, 86400),
    (1, None, 1, 1, 100), (7, 4, 1, 1, -5),
]


@pytest.fixture(scope="module")
def trips_dir(spark):
    rows = [
        dict(trip_id=i, source_file=f"2019{m:02d}_{'rides' if m <= 6 else 'usage_log'}.json", ageRange=a,
             idplug_station=p, idunplug_station=u, travel_time=t, unplug_hourTime=at(0))
        for i, (m, a, p, u, t) in enumerate(G1)
    ]
    rows.append(dict(trip_id=99, source_file="rides_extra.json", ageRange=1, travel_time=10, unplug_hourTime=at(0)))
    return write_tables(spark, bike_trips=rows)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_profiles_count(spark, trips_dir):
    assert as_dict(trips.trip_count(spark, trips_dir), "profile", "trips") == {"nonneg": 9, "day": 8}


def test_seasons_and_extremes(spark, trips_dir):
    assert as_dict(trips.trips_by_season(spark, trips_dir), "season", "trips") == {
        "autumn": 3, "winter": 2, "spring": 2, "summer": 2}
    ext = trips.usage_extremes(spark, trips_dir).filter("dimension = 'season'")
    assert as_dict(ext, "extreme", "value") == {"most": "autumn", "least": "spring"}


def test_season_means(spark, trips_dir):
    assert as_dict(trips.mean_duration_by_season(spark, trips_dir), "season", "mean_seconds") == {
        "winter": 300.0, "spring": 600.0, "summer": 900.0, "autumn": 29600.0}
    assert as_dict(trips.mean_minutes_by_season(spark, trips_dir), "season", "mean_minutes")["autumn"] == 493.33


def test_band_shares(spark, trips_dir):
    autumn = trips.trip_share_by_season_age(spark, trips_dir).filter("season = 'autumn'")
    assert as_dict(autumn, "ageRange", "trip_pct") == {0: 0.0, 1: 0.0, 2: 0.0, 3: 0.0, 4: 33.33, 5: 33.33, 6: 33.33}
    shares = as_dict(trips.trip_share_by_age(spark, trips_dir), "ageRange", "trip_pct")
    assert shares == {0: 12.5, 1: 12.5, 2: 12.5, 3: 12.5, 4: 25.0, 5: 12.5, 6: 12.5}


def test_durations(spark, trips_dir):
    assert trips.mean_duration(spark, trips_dir).first()["mean_seconds"] == 750.0
    pct = as_dict(trips.duration_share_by_age(spark, trips_dir), "ageRange", "duration_pct")
    assert [round(pct[b], 3) for b in range(7)] == [10.0, 0.0, 5.0, 15.0, 30.0, 6.667, 33.333]
    assert tuple(trips.longest_trip_age(spark, trips_dir).first()) == (6, 2000)
    assert as_dict(trips.mean_duration_extremes(spark, trips_dir), "extreme", "ageRange") == {"highest": 6, "lowest": 1}


def test_station_extremes(spark, trips_dir):
    assert as_dict(trips.arrival_station_extremes(spark, trips_dir), "extreme", "station") == {"most": 1, "least": 3}
    assert as_dict(trips.departure_station_extremes(spark, trips_dir), "extreme", "station") == {"most": 2, "least": 3}


def test_cleaning_report(spark, trips_dir):
    report = as_dict(trips.trip_cleaning_report(spark, trips_dir), "reason", "rows")
    assert report == {"no_month_file": 1, "null_age": 1, "null_duration": 0, "negative_duration": 1,
                      "day_or_longer": 1, "kept": 8}


def test_study_tables_are_stored(spark, trips_dir, tmp_path):
    seasons = trips.seasonal_study(spark, trips_dir, out_dir=str(tmp_path / "s"))
    flags = {r["season"]: (r["is_most"], r["is_least"]) for r in seasons.collect()}
    assert flags["autumn"] == (True, False) and flags["spring"] == (False, True)
    bands = trips.age_study(spark, trips_dir, out_dir=str(tmp_path / "a"))
    assert bands.count() == 7
    assert (tmp_path / "a" / "arrival_station_extremes").exists()


def msg(seq, t, topic, payload, site=0):
    return dict(seq=seq, ts=at(t), site=site, topic=topic, payload=payload, qos=0, retain=False)


def test_numbers(spark):
    payloads = ["2", "9", "97", "1", "-7", "3.0", "1e3", "abc"]
    folder = write_tables(spark, messages=[msg(i, i, "numbers", p) for i, p in enumerate(payloads)])
    kinds = {r["kind"]: r["messages"] for r in messages.number_frequencies(spark, folder).filter("int_value IS NULL AND real_value IS NULL").collect()}
    assert kinds == {"integer": 5, "real": 2, "invalid": 1}
    primes = sorted(r["value"] for r in messages.label_primes(spark, folder).filter("is_prime").collect())
    assert primes == [2, 97]


def test_sensor_windows(spark):
    rows = [msg(1, 0, "temperature/a", "20"), msg(2, 1, "temperature/b", "9"), msg(3, 4, "temperature/a", "22"),
            msg(4, 5, "temperature/a", "30")]
    folder = write_tables(spark, messages=rows)
    per = {(r["window_start"], r["sensor"]): (r["min_value"], r["max_value"], r["mean_value"])
           for r in sensors.sensor_window_stats(spark, folder).collect()}
    assert per[(at(0), "a")] == (20, 22, 21) and per[(at(0), "b")] == (9, 9, 9) and per[(at(5), "a")] == (30, 30, 30)
    overall = {r["window_start"]: (r["min_value"], r["max_value"], r["mean_value"])
               for r in sensors.all_sensors_window_stats(spark, folder).collect()}
    assert overall == {at(0): (9, 22, 17), at(5): (30, 30, 30)}


GATE = ["H40", "T30", "H41", "T31", "H70", "T30", "H50", "H71", "H42", "T35", "H43", "T29", "H44"]


def gate_rows():
    return [msg(i, i, "temperature/s0" if r[0] == "T" else "humidity", r[1:]) for i, r in enumerate(GATE)]


def test_gate(spark):
    folder = write_tables(spark, messages=gate_rows())
    out = sensors.gated_humidity(spark, folder, "temperature/s0", 30, 70).orderBy("seq")
    assert [r["humidity"] for r in out.collect()] == [70, 50, 71, 43]


def test_gate_service_matches_batch(spark, tmp_path):
    folder = write_tables(spark, messages=gate_rows())
    from pedalflow.streaming.services import humidity_gate_service
    out = humidity_gate_service(spark, folder, "temperature/s0", 30, 70, out_dir=str(tmp_path / "g")).orderBy("seq")
    assert [r["humidity"] for r in out.collect()] == [70, 50, 71, 43]


def test_timers(spark):
    # The four requests sent by the timer client, all at t = 0.
    reqs = ["clients/uno,4,one", "clients/dos,1,two", "clients/uno,2,three", "clients/dos,5,four"]
    rows = [msg(i, 0, "clients/timeout", p) for i, p in enumerate(reqs)] + [msg(10, 5, "humidity", "1")]
    folder = write_tables(spark, messages=rows)
    released = messages.delayed_release(spark, folder).orderBy("due_ts").collect()
    assert [(r["payload"], r["due_ts"]) for r in released] == [("two", at(1)), ("three", at(2)), ("one", at(4)), ("four", at(5))]
    early = messages.delayed_release(spark, folder, as_of=at(4))
    assert sorted(r["payload"] for r in early.collect()) == ["one", "three", "two"]
    decoded = messages.decode_timer_requests(spark, folder).filter("seq = 0").first()
    assert (decoded["target"], decoded["delay_s"], decoded["body"]) == ("clients/uno", 4, "one")


def test_merge(spark):
    slots = {0: [1, 4, 9, -1], 1: [0, 4, -2], 2: [2, 7]}
    rows = [dict(producer=p, seq=i + 1, value=v) for p, vs in slots.items() for i, v in enumerate(vs)]
    folder = write_tables(spark, runs=rows)
    merged = runs.merge_sorted_runs(spark, folder).orderBy("position").collect()
    assert [r["value"] for r in merged] == [0, 1, 2, 4, 4, 7, 9]
    assert [r["position"] for r in merged] == list(range(1, 8))
    prefix = runs.merge_safe_prefix(spark, folder).orderBy("position").collect()
    assert [r["value"] for r in prefix] == [0, 1, 2, 4, 4]


def test_crossings(spark):
    spec = [(1, "north", 0, 0, 10), (2, "north", 1, 5, 12), (3, "south", 2, 12, 20), (4, "pedestrian", 3, 19, 30)]
    rows = [dict(crossing_id=e, bridge=1, entity=e, kind=k, request_ts=at(r), enter_ts=at(a), exit_ts=at(b))
            for e, k, r, a, b in spec]
    folder = write_tables(spark, crossings=rows)
    pairs = [(r["crossing_a"], r["crossing_b"]) for r in bridges.interval_conflicts(spark, folder).collect()]
    assert pairs == [(4, 3)]
    north = {r["ts"]: (r["waiting"], r["inside"], r["finished"])
             for r in bridges.running_occupancy(spark, folder).filter("kind = 'north'").collect()}
    assert north[at(1)] == (1, 1, 0) and north[at(5)] == (0, 2, 0) and north[at(12)] == (0, 0, 2)


def test_room(spark):
    # Made-up chat events for the test.
    acts = [(1, "a", "join"), (2, "b", "join"), (3, "a", "message"), (4, "b", "quit"), (5, "b", "message"), (6, "a", "message")]
    member = {"a": 1, "b": 2}
    rows = [dict(seq=s, ts=at(s), room=7, member=member[m], action=act, body="hi" if act == "message" else None)
            for s, m, act in acts]
    folder = write_tables(spark, room_events=rows)
    sessions = {r["member"]: (r["join_seq"], r["quit_seq"]) for r in chat.presence_sessions(spark, folder).collect()}
    assert sessions == {1: (1, None), 2: (2, 4)}
    got = sorted((r["event_seq"], r["recipient"], r["kind"]) for r in chat.fan_out_messages(spark, folder).collect())
    assert got == [(1, 1, "ack"), (2, 1, "join"), (2, 2, "ack"), (3, 1, "ack"), (3, 2, "message"), (4, 1, "quit"), (6, 1, "ack")]
