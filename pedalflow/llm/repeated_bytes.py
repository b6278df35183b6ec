"""Removing long byte strings that occur more than once in the corpus.

Every string of 200 bytes has an anchor, the 40 bytes in it with the smallest hash; equal strings have
equal anchors. Consecutive strings with one anchor form a segment. Only segments whose anchor occurs
again can hold repeated strings. Segments that are equal as a whole repeat; the distinct ones of an
anchor meet in one task, which sorts their suffixes block by block and finds the equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pedalflow.llm.arrow_columns import append_columns
from pedalflow.llm.suffix_blocks import eight_bytes, repeated_starts
from pedalflow.session import run_folder, shared_dir

LENGTH = 200
GRAM = 40
BLOCK_BYTES = 4 << 20
_PLACE_BITS = 23  # of a position in a block while anchors are chosen
_ODD = np.uint64(0x9E3779B97F4A7C15)

SEGMENT = "struct<gram:bigint,segment:bigint,start:bigint,strings:int>"


def _segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, start, strings) of the segments of a block of at most 2 ** 23 bytes."""
    words = eight_bytes(np.frombuffer(text, dtype=np.uint8))
    n = len(text) - GRAM + 1
    grams = np.zeros(n, dtype=np.uint64)
    for at in range(0, GRAM, 8):
        grams = (grams ^ words[at : at + n]) * _ODD
        grams ^= grams >> np.uint64(31)
    grams *= _ODD
    places = np.arange(len(grams), dtype=np.uint64)
    # Smallest hash in each window of grams, the leftmost one of equals: windows of 1, 2, 4, ... grams.
    smallest = grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places
    width, window = 1, LENGTH - GRAM + 1
    while 2 * width <= window:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    strings = len(text) - LENGTH + 1
    chosen = np.minimum(smallest[:strings], smallest[window - width : window - width + strings])
    starts = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    anchors = (chosen[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    return grams[anchors], starts, np.diff(np.append(starts, strings))


def text_segments(text: bytes) -> list[tuple[np.ndarray, ...]]:
    """(anchor hash, own hash, start, strings) of a text's segments, a block of it at a time.

    A text shorter than 200 bytes has none.
    """
    out = []
    for begin in range(0, len(text) - LENGTH + 1, BLOCK_BYTES):
        block = text[begin : begin + BLOCK_BYTES + LENGTH - 1]
        grams, starts, strings = _segments(block)
        stops = starts + strings + LENGTH - 1
        own = [xxh3_64_intdigest(block[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
        out.append((grams.view(np.int64), np.array(own, dtype=np.uint64).view(np.int64), begin + starts, strings.astype(np.int32)))
    return out


def _segment_batch(texts: pa.Array) -> list[pa.Array]:
    types = {"gram": np.int64, "segment": np.int64, "start": np.int64, "strings": np.int32}
    parts, sizes = [tuple(np.zeros(0, dtype=t) for t in types.values())], [0]
    for text in texts.cast(pa.large_binary()):
        found = text_segments(text.as_py() or b"")
        parts += found
        sizes.append(sum(len(x[0]) for x in found))
    columns = [pa.array(np.concatenate(x)) for x in zip(*parts)]
    return [pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(columns, names=list(types)))]


def _runs(found: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(found, prepend=False, append=False)).reshape(-1, 2)
    return [{"first": a, "stop": b} for a, b in edges.tolist()]


def _sort_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive ordered by anchor. Whole anchors are gathered up to a block, then sorted together."""
    schema = pa.schema([("gram", pa.int64()), ("segment", pa.int64()), ("strings", pa.int32()),
                        ("runs", pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())])))])
    rows: list[tuple] = []
    held = 0

    def finish() -> pa.RecordBatch:
        sizes = np.array([len(r[3]) for r in rows])
        begins = np.cumsum(sizes) - sizes
        strings = np.array([r[2] for r in rows])
        inside = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        found = repeated_starts(np.frombuffer(b"".join(r[3] for r in rows), dtype=np.uint8), np.repeat(begins, strings) + inside, LENGTH)
        cuts = np.cumsum(strings)[:-1]
        runs = [_runs(x) for x in np.split(found, cuts)]
        columns = [[r[i] for r in rows] for i in range(3)] + [runs]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    for batch in batches:
        for gram, segment, strings, body in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if held >= BLOCK_BYTES and gram != rows[-1][0]:
                yield finish()
                rows, held = [], 0
            rows.append((gram, segment, strings, body))
            held += len(body)
    if rows:
        yield finish()


def repeated_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """The bytes to remove from each distinct text that has any: text_key, n_bytes, spans.

    Texts are told apart by a 64-bit hash and their length, segments by that of their anchor, their own
    hash and their length. Copies of a text are looked at once and counted.
    """
    shared_dir(documents.sparkSession)
    keyed = documents.select(F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("n_bytes"), F.col(text).cast("binary").alias("text")).where(F.col("n_bytes") >= LENGTH)
    found = append_columns(keyed, "text", f"segments array<{SEGMENT}>", _segment_batch)
    stored = f"{run_folder(documents.sparkSession, 'repeated-bytes')}/segments"
    found.select("text_key", "n_bytes", F.inline("segments")).write.parquet(stored)
    places = documents.sparkSession.read.parquet(stored)
    repeated = places.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    same_place = ["text_key", "n_bytes", "start", "gram", "segment", "strings"]
    places = places.join(repeated, "gram").groupBy(*same_place).agg(F.count(F.lit(1)).alias("copies")).checkpoint()

    segment = ["gram", "segment", "strings"]
    kinds = places.groupBy(*segment).agg(F.sum("copies").alias("copies"), F.min(F.struct("text_key", "n_bytes", "start")).alias("at")).checkpoint()
    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    wanted = (
        kinds.join(mixed, "gram").groupBy("at.text_key", "at.n_bytes")
        .agg(F.collect_list(F.struct(*segment, F.col("at.start").alias("start"))).alias("wanted"))
    )
    texts = keyed.groupBy("text_key", "n_bytes").agg(F.first("text").alias("text"))
    bodies = (
        texts.join(wanted, ["text_key", "n_bytes"]).select("text", F.explode("wanted").alias("w"))
        .select("w.gram", "w.segment", "w.strings", F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.strings") + LENGTH - 1).alias("body"))
    )
    runs = "runs array<struct<first:bigint,stop:bigint>>"
    sorted_runs = bodies.repartition("gram").sortWithinPartitions("gram").mapInArrow(_sort_anchors, f"gram bigint, segment bigint, strings int, {runs}")
    whole = kinds.where("copies > 1").select(*segment, F.array(F.struct(F.lit(0).cast("bigint").alias("first"), F.col("strings").cast("bigint").alias("stop"))).alias("runs"))
    covered = whole.unionByName(sorted_runs.where(F.size("runs") > 0))
    spans = places.join(covered, segment).select("text_key", "n_bytes", "start", F.explode("runs").alias("run"))
    span = F.struct((F.col("start") + F.col("run.first")).alias("start"), (F.col("start") + F.col("run.stop") + LENGTH - 1).alias("stop"))
    return spans.groupBy("text_key", "n_bytes").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def _cut_batch(rows: pa.Array) -> list[pa.Array]:
    kept, removed, runs = [], [], []
    for row in rows:
        text, spans = row["text"].as_py() or b"", row["spans"].as_py() or []
        parts, at, n = [], 0, 0
        for span in spans:
            if span["start"] > at or not n:
                parts.append(text[at : span["start"]])
                n += 1
            at = max(at, span["stop"])
        parts.append(text[at:])
        kept.append(b"".join(parts))
        removed.append(len(text) - len(kept[-1]))
        runs.append(n)
    return [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]


def remove_repeated(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with n_bytes, n_removed, n_spans and kept, the bytes left, instead of the text.

    A byte goes if it is part of a string of 200 bytes that also starts anywhere else in the input, the
    same text included. A null text counts as empty. Columns of these names are replaced.
    """
    keyed = documents.drop("n_bytes", "n_removed", "n_spans", "kept").withColumns({"text_key": F.xxhash64(text), "n_bytes": F.coalesce(F.octet_length(text), F.lit(0))})
    spans = repeated_spans(documents, text).withColumnRenamed("spans", "_spans")
    joined = keyed.join(spans, ["text_key", "n_bytes"], "left")
    cut = F.struct(F.col(text).cast("binary").alias("text"), F.col("_spans").alias("spans"))
    whole = joined.withColumn("_cut", cut).drop(text, "text_key", "_spans")
    return append_columns(whole, "_cut", "n_removed bigint, n_spans bigint, kept binary", _cut_batch).drop("_cut")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(documents).select(
        "doc_id", F.col("n_bytes").cast("bigint").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
