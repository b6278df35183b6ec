"""Stream jobs: many micro-batches and a restart give the same final result as one batch run."""

import os

import pyarrow.parquet as pq
import pytest

from pedalflow.streaming.sql import reference_sql
from pedalflow.streaming import chat as chat_stream
from pedalflow.plans.chat import fan_out_messages
from pedalflow.streaming import feed, merge, services
from pedalflow.streaming.runner import BatchOutput, run_batches
from tests.conftest import data_root


def split_table(source_dir: str, table: str, parts: int, target: str, order: str) -> list[str]:
    """Write the table's rows, in ``order``, as ``parts`` files of a folder table; return their paths."""
    rows = pq.read_table(os.path.join(source_dir, f"{table}.parquet")).sort_by(order)
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


JOBS = {
    "ingest_messages": ("messages", "seq", lambda s, d, o, **kw: feed.ingest_messages(s, d, out_dir=o, **kw)),
    "relay_messages": ("messages", "seq", lambda s, d, o, **kw: feed.relay_messages(s, d, out_dir=o, **kw)),
    "sensor_running_mean": ("messages", "seq", lambda s, d, o, **kw: feed.sensor_running_mean(s, d, out_dir=o, **kw)),
    "timer_service": ("messages", "seq", lambda s, d, o, **kw: services.timer_service(s, d, out_dir=o, **kw)),
    "humidity_gate_service": ("messages", "seq", lambda s, d, o, **kw: services.humidity_gate_service(s, d, out_dir=o, **kw)),
    "temperature_monitor": ("messages", "seq", lambda s, d, o, **kw: services.temperature_monitor(s, d, out_dir=o, **kw)),
    "chat_server": ("room_events", "seq", lambda s, d, o, **kw: chat_stream.chat_server(s, d, out_dir=o, **kw)),
    "merge_runs_stream": ("runs", "seq", lambda s, d, o, **kw: merge.merge_runs_stream(s, d, out_dir=o, **kw)),
}
FLUSHING = {"temperature_monitor", "merge_runs_stream"}


def test_stop_at_each_write(spark, tmp_path, monkeypatch):
    """A job that is stopped before and after each of its writes in turn loses and doubles nothing."""
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    for value in (1, 10):
        spark.range(value, value + 2).coalesce(1).write.mode("append").parquet(folder)
    schema = spark.read.parquet(folder).schema

    def step(rows, output):
        todo = output.latest("held").unionByName(rows)
        output.write("held", todo.filter("id % 2 = 1"))
        output.write("out", todo.filter("id % 2 = 0").unionByName(output.latest("held")))

    write, done = BatchOutput.write, set()

    def stopping(self, name, df):
        for moment in ("before", "after"):
            if (name, self.batch, moment) not in done:
                done.add((name, self.batch, moment))
                raise RuntimeError("stopped by the test")
            if moment == "before":
                write(self, name, df)

    monkeypatch.setattr(BatchOutput, "write", stopping)
    for _ in range(30):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder).dropDuplicates(["id"])
        try:
            output = run_batches(stream, root, {"held": schema, "out": schema}, step)
            break
        except Exception as stop:
            assert "stopped by the test" in str(stop)
    assert len(done) == 12  # two batches of three writes
    assert sorted(r.id for r in output.rows("out").collect()) == [1, 2, 10]
    assert sorted(r.id for r in output.latest("held").collect()) == [1, 11]


def test_merge_corrects_runs_that_do_not_ascend(spark, tmp_path):
    from tests.tables import write_in_parts

    parts = [[(1, 1, 5), (1, 2, 6), (1, 3, 20), (2, 1, 7), (2, 2, 21)], [(1, 4, 3), (1, 5, 30), (2, 3, 30), (1, 7, 4)], [(2, 4, 9), (1, 6, -1)]]
    rows = [[dict(producer=p, seq=s, value=v) for p, s, v in part] for part in parts]
    folder, out = str(tmp_path / "data"), str(tmp_path / "o")
    seen = []
    for i, part in enumerate(rows):
        write_in_parts(spark, folder, "runs", [part])
        written = merge.merge_runs_stream(spark, folder, out_dir=out, finish=False).orderBy("position").collect()
        assert [r.position for r in written] == list(range(1, len(written) + 1))
        seen.append([r.value for r in written])
        final = merge.merge_runs_stream(spark, folder, out_dir=out).orderBy("position").collect()
        kept = [(v, p, s) for q in parts[: i + 1] for p, s, v in q if v >= 0 and not (i == 2 and p == 1 and s > 6)]
        assert [(r.value, r.producer, r.seq) for r in final] == sorted(kept)
    assert seen == [[5, 6, 7], [3, 5, 6, 7, 20, 21], [3, 5, 6, 7, 9, 20, 21]]


def test_chat_events_whose_times_run_backwards(spark, tmp_path):
    from tests.tables import at, write_in_parts

    def e(seq, t, member, action):
        return dict(seq=seq, ts=at(t), room=1, member=member, action=action, body="hello" if action == "message" else None)

    # Chat events made up for the test: later ones carry earlier times.
    first = [e(1, 5000, 1, "join"), e(2, 4000, 2, "join"), e(3, 1000, 1, "message")]
    later = [e(4, 3000, 2, "quit"), e(5, 9000, 1, "message"), e(6, 100, 2, "join")]
    folder = str(tmp_path / "data")
    write_in_parts(spark, folder, "room_events", [first, later])
    result = chat_stream.chat_server(spark, folder, out_dir=str(tmp_path / "o"), max_files_per_trigger=1)
    columns = result.columns
    assert sorted(map(str, result.collect())) == sorted(map(str, fan_out_messages(spark, folder).select(columns).collect()))


def test_gate_corrects_what_it_forwarded_long_ago(spark, tmp_path):
    from tests.tables import at, write_in_parts

    def m(seq, t, topic, payload):
        return dict(seq=seq, ts=at(t), site=0, topic=topic, payload=payload, qos=0, retain=False)

    week = 7 * 86400
    parts = [
        [m(1, 10, "temperature/s0", "31"), m(2, 20, "humidity", "40"), m(3, week, "humidity", "41")],
        [m(4, 2 * week, "humidity", "42")],
        [m(5, 15, "temperature/s0", "20"), m(6, week + 1, "temperature/s0", "35"), m(7, 12, "humidity", "43")],
    ]
    folder = str(tmp_path / "data")
    write_in_parts(spark, folder, "messages", parts)
    out = services.humidity_gate_service(spark, folder, "temperature/s0", 25, 70, out_dir=str(tmp_path / "o"), max_files_per_trigger=1)
    assert [r.seq for r in out.orderBy("seq").collect()] == [4, 7]


def test_number_study_counts(spark, tmp_path):
    source = os.path.join(data_root(), "odd")
    data = str(tmp_path / "data")
    split_table(source, "messages", 3, data, "seq")
    result = {r["kind"]: r for r in feed.number_study(spark, data, out_dir=str(tmp_path / "o"), max_files_per_trigger=1).collect()}
    from pedalflow.plans import messages
    freq = messages.number_frequencies(spark, source)
    kinds = {r["kind"]: r["messages"] for r in freq.filter("int_value IS NULL AND real_value IS NULL").collect()}
    assert {k: r["messages"] for k, r in result.items()} == kinds
    values = freq.filter("int_value IS NOT NULL OR real_value IS NOT NULL").groupBy("kind").count()
    assert {r["kind"]: r["count"] for r in values.collect()} == {
        k: result[k]["distinct_values"] for k in ("integer", "real") if result[k]["distinct_values"]}
    primes = messages.label_primes(spark, source).filter("is_prime").count()
    assert result["integer"]["primes"] == primes
    assert result["invalid"]["distinct_values"] is None


def test_gate_applies_a_late_reading_at_its_event_time(spark, tmp_path):
    from tests.tables import at, write_in_parts

    def m(seq, t, topic, payload):
        return dict(seq=seq, ts=at(t), site=0, topic=topic, payload=payload, qos=0, retain=False)

    first = [m(1, 10, "temperature/s0", "31"), m(2, 20, "humidity", "40"), m(3, 30, "humidity", "41")]
    late = [m(4, 15, "temperature/s0", "20"), m(5, 40, "temperature/s0", "35"), m(6, 50, "humidity", "42")]
    folder = str(tmp_path / "data")
    write_in_parts(spark, folder, "messages", [first, late])
    out = services.humidity_gate_service(spark, folder, "temperature/s0", 25, 70, out_dir=str(tmp_path / "o"),
                                         max_files_per_trigger=1)
    # The reading at t = 15, delivered late, closed the gate before t = 20 and t = 30.
    assert [r.seq for r in out.orderBy("seq").collect()] == [6]


def test_relay_of_bytes_resumes_without_loss(spark, tmp_path):
    from pyspark.sql import functions as F

    from tests.tables import at, write_in_parts

    # Payloads that are no valid text, made up for the test.
    payloads = [b"", b"\x00\xff\xfe ", b" \t\n", b"\xc3\x28", bytes(range(256))]
    rows = [dict(seq=i, ts=at(i), site=0, topic="a/b" if i % 4 else "clients/test", payload=payloads[i % 5].hex(), qos=0, retain=False) for i in range(40)]
    folder, out = str(tmp_path / "data"), str(tmp_path / "o")
    for part in (rows[:20], rows[15:]):
        write_in_parts(spark, folder, "messages", [part])
        stream = feed.read_table_stream(spark, folder, "messages").withColumn("payload", F.unhex("payload"))
        relayed = feed.relay(stream, "a/#", out).collect()
    assert sorted((r.seq, bytes(r.payload)) for r in relayed) == [(i, payloads[i % 5]) for i in range(40) if i % 4]
