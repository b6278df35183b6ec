"""Finding benchmark passages in training documents with an FM-index per shard of documents.

Benchmark items are cut into windows of 13 consecutive words. Each task indexes its documents in
shards of bounded size, looks all windows up by backward search, locates their occurrences from
sampled suffix positions, and merges them into spans of words to remove.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.arrow_columns import append_columns
from pedalflow.llm.fm_index import FMIndex

WINDOW_WORDS = 13
# A document is contaminated when at least one word in so many is part of a benchmark passage.
WORDS_PER_HIT = 20
SHARD_WORDS = 2_000_000
# Benchmark text that is searched for in one pass over the documents; more text takes more passes.
PASS_BYTES = 64 << 20

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_GAP = 1  # ends a run of indexed words; the ids of words start above it

FOUND = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,stop:bigint>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class Phrases:
    """Distinct windows as rows of word ids, with the items that each one occurs in."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str, bytes]]) -> Phrases:
    """An item of fewer than 13 words is one window; one without words has none."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + _GAP + 1) for w in words_of(text)]
        for start in range(max(1, len(ids) - WINDOW_WORDS + 1) if ids else 0):
            owners[tuple(ids[start : start + WINDOW_WORDS])].add(item)
    windows = np.zeros((len(owners), WINDOW_WORDS), dtype=np.int32)
    for row, window in zip(windows, owners):
        row[: len(window)] = window
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), [sorted(x) for x in owners.values()])


def _occurrences(words: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, place) of every occurrence in ``words``, where 0 stands for a word of no phrase.

    Only runs of known words that are long enough for the shortest phrase can hold one, so only
    these are indexed.
    """
    edges = np.flatnonzero(np.diff(words > 0, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= phrases.lengths.min()
    starts, stops = starts[long], stops[long]
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    lengths = stops - starts + 1  # and the gap after each run
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
    symbols = np.append(words, 0)[places]
    symbols[ends - 1] = _GAP
    index = FMIndex(symbols)
    low, high = index.search(phrases.windows, phrases.lengths)
    counts = high - low
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    return phrase, places[index.locate(rows)]


def _search_shard(documents: list[np.ndarray], phrases: Phrases) -> list[tuple[list[str], np.ndarray]]:
    """Per document the items found and the merged spans (start, stop) of words they cover."""
    sizes = np.array([len(d) + 1 for d in documents])  # one place between documents that nothing covers
    starts = np.cumsum(sizes) - sizes
    words = np.zeros(sizes.sum(), dtype=np.int32)
    for start, ids in zip(starts, documents):
        words[start : start + len(ids)] = ids
    phrase, place = _occurrences(words, phrases)
    change = np.bincount(place, minlength=len(words)) - np.bincount(place + phrases.lengths[phrase], minlength=len(words))
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False)).reshape(-1, 2)
    first = np.searchsorted(edges[:, 0], np.append(starts, len(words)))
    items: dict[int, set[str]] = defaultdict(set)
    owner = np.searchsorted(starts, place, side="right") - 1
    for document, found in np.unique(np.stack((owner, phrase), axis=1), axis=0).tolist():
        items[document].update(phrases.items[found])
    return [(sorted(items[i]), edges[first[i] : first[i + 1]] - starts[i]) for i in range(len(documents))]


def _search_batch(texts: pa.Array, phrases: Phrases) -> list[pa.Array]:
    results: list[tuple[list[str], np.ndarray]] = []
    n_words: list[int] = []
    shard: list[np.ndarray] = []
    held = 0
    for text in texts.cast(pa.large_binary()):
        words = words_of(text.as_py() or b"")
        n_words.append(len(words))
        shard.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), dtype=np.int32, count=len(words)))
        held += len(words)
        if held >= SHARD_WORDS:
            results += _search_shard(shard, phrases)
            shard, held = [], 0
    if shard:
        results += _search_shard(shard, phrases)
    spans = [[{"start": a, "stop": b} for a, b in s.tolist()] for _, s in results]
    return [
        pa.array(n_words, pa.int64()),
        pa.array([int((s[:, 1] - s[:, 0]).sum()) for _, s in results], pa.int64()),
        pa.array([i for i, _ in results], pa.list_(pa.string())),
        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ]


def _merged(found: list[str]) -> dict:
    """Expressions that unite what several passes found in a document."""
    spans = F.sort_array(F.flatten(F.array(*[F.col(f"{c}.spans") for c in found])))
    begin = F.array().cast("array<struct<start:bigint,stop:bigint>>")

    def add(done, s):
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["stop"], s["stop"]).alias("stop"))
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= s["start"])
        return F.when(joins, F.array_append(F.slice(done, 1, F.size(done) - 1), grown)).otherwise(F.array_append(done, s))

    return {
        "items": F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{c}.items") for c in found])))),
        "spans": F.aggregate(spans, begin, add),
    }


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``documents`` with n_words, n_hit, items, spans and contaminated, replacing columns of these names.

    ``benchmark`` has item_id and text. ``items`` are the ids of the items with a window in the
    document, sorted as strings; ``spans`` the merged runs [start, stop) of words they cover, and
    ``n_hit`` the words in them. A null text has no words. Items without an id are listed under an
    empty one; items without words match nothing. The benchmark is searched for in blocks of about
    ``pass_bytes`` of text, one after the other in the same task, so its size is not limited.
    """
    listed = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")
    ).where("text IS NOT NULL")
    size = listed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // pass_bytes
    out = documents.drop("n_words", "n_hit", "items", "spans", "contaminated")
    found = []
    for block in range(passes):
        rows = listed.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == block).collect()
        phrases = phrases_of([(r.item, bytes(r.text)) for r in rows])
        if not len(phrases.windows):
            phrases = Phrases({}, np.full((1, WINDOW_WORDS), _GAP + 1, dtype=np.int32), np.array([WINDOW_WORDS]), [[]])
        out = append_columns(out, text, FOUND, lambda texts, p=phrases: _search_batch(texts, p))
        if passes > 1:
            found.append(f"_pass{block}")
            out = out.withColumn(found[-1], F.struct("items", "spans")).drop("items", "spans", "n_hit")
    if passes > 1:
        covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
        out = out.withColumns(_merged(found)).withColumn("n_hit", covered).drop(*found)
    return out.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words and benchmark items that its passages share."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return mark_contaminated(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
