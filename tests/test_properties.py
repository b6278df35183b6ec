"""Laws the queries must obey, checked on small generated or stored inputs."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalflow.functions.numbers import _is_prime_int
from pedalflow.functions.topics import topic_matches
from pedalflow.operators.scan import latest_before, number_bucket, running_sums
from pedalflow.plans import bridges, messages, runs, trips
from tests.conftest import data_root


def trial_division(n: int) -> bool:
    if n < 2:
        return False
    d = 2
    while d * d <= n:
        if n % d == 0:
            return False
        d += 1
    return True


@given(st.integers(min_value=-10, max_value=2_000_000))
@settings(max_examples=300, deadline=None)
def test_miller_rabin_agrees_with_trial_division(n):
    assert _is_prime_int(n) == trial_division(n)


def test_known_large_primes():
    assert _is_prime_int(2**61 - 1) and _is_prime_int(9223372036854775783)
    assert not _is_prime_int(2**62) and not _is_prime_int(9223372036854775807)
    assert not _is_prime_int(3215031751)  # a strong pseudoprime to bases 2, 3, 5 and 7


def mqtt_reference(topic: str, flt: str) -> bool:
    t, f = topic.split("/"), flt.split("/")
    for i, level in enumerate(f):
        if level == "#":
            return True
        if i >= len(t):
            return False
        if level != "+" and level != t[i]:
            return False
    return len(t) == len(f)


TOPICS = ["temperature", "temperature/", "temperature/site3/t1", "temperature/site3/t1/raw", "Temperature/site0/t0",
          "temperature/site0/t0", "numbers", "numbers/", "humidity/extra", "a", "a/b", "a/b/c", "", "/", "a//b"]
FILTERS = ["temperature/#", "temperature/+/t0", "temperature/+", "#", "+", "+/#", "a/+/c", "numbers", "a/#", "+/b/#"]


def test_topic_filters_follow_mqtt(spark):
    df = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    for flt in FILTERS:
        got = {r.topic for r in df.filter(topic_matches(F.col("topic"), flt)).collect()}
        want = {t for t in TOPICS if mqtt_reference(t, flt)}
        assert got == want, flt


def test_decode_inverts_encode(spark):
    folder = os.path.join(data_root(), "odd")
    decoded = messages.decode_timer_requests(spark, folder).filter("valid")
    encoded = messages.encode_timer_requests(spark, folder)
    joined = encoded.join(decoded, "seq")
    back = joined.withColumn("p", F.split("payload", ",", 3))
    assert back.filter(
        (F.get("p", 0) != F.col("target")) | (F.get("p", 1).cast("bigint") != F.col("delay_s")) | (F.get("p", 2) != F.col("body"))
    ).count() == 0
    assert encoded.count() == decoded.count()


def test_merge_is_a_sorted_permutation_of_kept_values(spark):
    folder = os.path.join(data_root(), "odd")
    merged = runs.merge_sorted_runs(spark, folder).orderBy("position").collect()
    assert [r.position for r in merged] == list(range(1, len(merged) + 1))
    keys = [(r.value, r.producer, r.seq) for r in merged]
    assert keys == sorted(keys)
    kept = runs.kept_values(runs.load_runs(spark, folder))
    assert kept.count() == len(merged)


def test_group_counts_add_up(spark):
    folder = os.path.join(data_root(), "odd")
    total = {r.profile: r.trips for r in trips.trip_count(spark, folder).collect()}
    by_age = trips.trips_by_age(spark, folder).groupBy("profile").agg(F.sum("trips").alias("n"))
    assert {r.profile: r.n for r in by_age.collect()} == total
    assert trips.trips_by_season(spark, folder).agg(F.sum("trips")).first()[0] == total["nonneg"]
    monthly = trips.departures_by_month_station(spark, folder).agg(F.sum("trips")).first()[0]
    assert monthly == trips.departures_by_station(spark, folder).agg(F.sum("trips")).first()[0]
    report = {r.reason: r.rows for r in trips.trip_cleaning_report(spark, folder).collect()}
    assert report["kept"] == total["day"] and report["kept"] + report["day_or_longer"] == total["nonneg"]
    assert sum(report.values()) == spark.read.parquet(os.path.join(folder, "bike_trips.parquet")).count()


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_bucketed_scans_equal_plain_windows(spark, width):
    rng = random.Random(width)
    rows = [(rng.randrange(3), s, rng.choice([None, rng.randrange(100)])) for s in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, seq long, x long")
    bucket = number_bucket(F.col("seq"), width)
    sums = running_sums(df, ["k"], ["seq"], bucket, {"run": F.col("x")})
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("want", F.coalesce(F.sum(F.coalesce("x", F.lit(0))).over(w), F.lit(0)))
    assert sums.join(plain, ["k", "seq"]).filter(F.col("run") != F.col("want")).count() == 0
    last = latest_before(df, ["k"], ["seq"], bucket, {"prev": F.col("x")})
    wp = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    plain_last = df.withColumn("want", F.last("x", ignorenulls=True).over(wp))
    joined = last.join(plain_last, ["k", "seq"])
    assert joined.filter(~F.col("prev.v").eqNullSafe(F.col("want"))).count() == 0


def test_bucket_width_changes_no_conflict(spark):
    folder = os.path.join(data_root(), "odd")
    fine = bridges.interval_conflicts(spark, folder, bucket_seconds=5)
    coarse = bridges.interval_conflicts(spark, folder, bucket_seconds=3600)
    assert fine.count() == coarse.count() and fine.exceptAll(coarse).count() == 0


def test_repartitioning_changes_no_result(spark):
    folder = os.path.join(data_root(), "odd")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = trips.usage_extremes(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    seven = trips.usage_extremes(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(one) == sorted(seven)


def test_label_primes_against_trial_division(spark):
    folder = os.path.join(data_root(), "odd")
    rows = messages.label_primes(spark, folder).collect()
    small = [r for r in rows if r.value < 10**8]
    assert small and all(r.is_prime == trial_division(r.value) for r in small)
    assert all(not r.is_prime for r in rows if r.value < 2)


def test_number_window_counts_agree_with_parts(spark):
    from tests.compare import duck_rows

    folder = os.path.join(data_root(), "odd")
    got = {r.window_start: r for r in messages.number_window_counts(spark, folder).collect()}
    _, kinds = duck_rows(folder, """
        WITH m AS (SELECT DISTINCT seq, ts, topic, payload FROM messages WHERE topic = 'numbers'),
        t AS (SELECT ts, trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS p FROM m)
        SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS w,
               count(*) FILTER (WHERE regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL),
               count(*) FILTER (WHERE regexp_full_match(p, '[+-]?(([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)')),
               count(*)
        FROM t GROUP BY 1""")
    assert len(kinds) == len(got)
    for w, ints, reals, total in kinds:
        r = got[w]
        assert (r.integers, r.reals, r.invalid) == (ints, reals, total - ints - reals)
    primes = messages.label_primes(spark, folder).filter("is_prime").join(
        messages.number_messages(spark, folder).select("seq", "ts"), "seq"
    ).groupBy(F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3_600_000_000))).alias("w")).count()
    per_hour = {r.w: r["count"] for r in primes.collect()}
    assert all(got[w].primes == per_hour.get(w, 0) for w in got)


def test_primes_next_to_nulls_and_small_values_are_exact(spark):
    from pyspark.sql import functions as F

    from pedalflow.functions.numbers import is_prime

    expected = {None: None, -7: False, 0: False, 2: True, 9: False, 9007199254740997: True, 9007199254740993: False,
                2305843009213693951: True, 9223372036854775783: True, 9223372036854775807: False}
    rows = spark.createDataFrame([(n,) for n in expected], "n bigint").coalesce(1)
    assert {r.n: r.p for r in rows.select("n", is_prime(F.col("n")).alias("p")).collect()} == expected
