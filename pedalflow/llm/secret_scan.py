"""Finding secrets in texts: by their usual notation, and by how random their characters are.

Three patterns find what is written like a secret: an assigned password or token, an access key, a
long hexadecimal number. Beyond these, every long run of identifier characters is scored by two
character Markov models, one of random strings and one of ordinary words and identifiers. A run is a
secret if the first model explains it better by a wide enough margin.

Both models are trained here from labelled samples. The runs of the whole corpus are samples: those
that a pattern found are random, all others ordinary. As a corpus may hold few secrets, or secrets of
one alphabet only, a set of generated random strings is added to the random ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.arrow_columns import append_columns

# Kind of secret, its pattern, the group that holds the secret itself, and the least length of that group.
PATTERNS = [
    ("assign", re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 1, 6),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(rb"[0-9a-f]{24,}"), 0, 24),
]
RANDOM = "random"

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SYMBOLS = len(ALPHABET) + 1  # 0 stands for every other byte
CODES = bytes(ALPHABET.find(byte) + 1 for byte in range(256))
RUN = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")

GENERATED_SAMPLES = 20_000  # random strings of each alphabet
MIN_LOG_ODDS = 15.0  # of a run, in nats: about one secret among three million runs is expected
MIN_DISTINCT = 8  # characters of a run: fewer make a rule or filler, not a secret
_BACKOFF = 8.0  # weight of the shorter context's estimate, in observations


def _with_match(texts: pa.Array, pattern: re.Pattern) -> pa.Array:
    """Which texts the pattern matches anywhere. Few do, and Arrow finds them much faster than ``re``."""
    found = pc.match_substring_regex(texts, pattern.pattern.decode(), ignore_case=bool(pattern.flags & re.I))
    return found.fill_null(False)


def _with_pattern(texts: pa.Array) -> pa.Array:
    return reduce(pc.or_, (_with_match(texts, pattern) for _, pattern, *_ in PATTERNS))


def pattern_matches(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, kind, stop, start of the secret itself) of the patterns' matches, ordered."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), kind, m.end(), m.start(group)) for m in pattern.finditer(text) if m.end() - m.start(group) >= least]
    return sorted(found)


def _triples(text: bytes) -> np.ndarray:
    """For each byte the code of itself and the two bytes before it."""
    codes = np.frombuffer(b"\0\0" + text.translate(CODES), dtype=np.uint8).astype(np.int32)
    return (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]


def _count_texts(batches: Iterator[pa.RecordBatch], label: bool | None) -> Iterator[pa.RecordBatch]:
    """Occurrences of each triple in ordinary and in random strings, one row per triple that occurs."""
    counts = np.zeros((2, SYMBOLS**3), dtype=np.int64)
    for batch in batches:
        texts = batch.column(0).cast(pa.large_binary())
        mixed = _with_pattern(texts).to_pylist() if label is None else [False] * len(texts)
        for value, has_secrets in zip(texts, mixed):
            text = value.as_py() or b""
            triples = _triples(text)
            if has_secrets:
                random = np.zeros(len(text), dtype=bool)
                for _, _, stop, secret in pattern_matches(text):
                    random[secret:stop] = True
                np.add.at(counts[1], triples[random], 1)
                triples = triples[~random]
            np.add.at(counts[int(bool(label))], triples, 1)
    counts[:, ::SYMBOLS] = 0  # triples that end in no identifier character
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], names=["triple", "ordinary", "random"])


def count_triples(texts: DataFrame, random: bool | None = None, text: str = "text") -> DataFrame:
    """How often three characters follow each other in ordinary strings and in random ones.

    ``random`` labels the texts as a whole; without it, what the patterns find in them is random and the
    rest ordinary. At most one row for each of 68 ** 3 triples: triple, ordinary, random.
    """
    counted = texts.select(text).mapInArrow(partial(_count_texts, label=random), "triple bigint, ordinary bigint, random bigint")
    return counted.groupBy("triple").agg(F.sum("ordinary").alias("ordinary"), F.sum("random").alias("random"))


def generated_secrets(spark: SparkSession, n: int = GENERATED_SAMPLES) -> DataFrame:
    """``n`` random strings in each of the usual alphabets: hexadecimal, base 64, letters and digits."""
    digest = F.sha2(F.concat(F.lit("sample"), F.col("id").cast("string")), 256)
    base64 = F.base64(F.unhex(digest))
    forms = F.array(digest, base64, F.regexp_replace(base64, "[+/=]", ""), F.upper(F.regexp_replace(base64, "[+/=]", "")))
    return spark.range(n).select(F.explode(forms).alias("text"))


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """log P(character | the two before it), each context backed off to the next shorter one."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    known = np.full(SYMBOLS, 1 / (SYMBOLS - 1))
    for n in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        known = (n + _BACKOFF * known) / (n.sum(axis=-1, keepdims=True) + _BACKOFF)
    return np.log(known)


def train_log_odds(counts: DataFrame) -> np.ndarray:
    """For each triple, log P under the model of random strings less log P under that of ordinary ones.

    The counts are collected: the alphabet bounds them, at 68 ** 3 rows, whatever the corpus.
    """
    table = counts.groupBy("triple").agg(F.sum("ordinary").alias("ordinary"), F.sum("random").alias("random")).toArrow()
    dense = np.zeros((2, SYMBOLS**3))
    for row, name in enumerate(("ordinary", "random")):
        dense[row, table.column("triple").to_numpy()] = table.column(name).to_numpy()
    return (_log_probabilities(dense[1]) - _log_probabilities(dense[0])).ravel().astype(np.float32)


def random_runs(text: bytes, log_odds: np.ndarray, min_log_odds: float = MIN_LOG_ODDS) -> list[tuple[int, int]]:
    """(start, stop) of the runs that are far more likely to be random than to be ordinary.

    A run without any letter is a number and not looked at.
    """
    found = []
    for m in RUN.finditer(text):
        run = m.group()
        if len(set(run)) >= MIN_DISTINCT and re.search(rb"[A-Za-z]", run) and log_odds[_triples(run)].sum() >= min_log_odds:
            found.append(m.span())
    return found


def _scan_batch(texts: pa.Array, log_odds: np.ndarray) -> list[pa.Array]:
    rows = []
    names = [name for name, *_ in PATTERNS] + [RANDOM]
    texts = texts.cast(pa.large_binary())
    for value, has_pattern, has_run in zip(texts, _with_pattern(texts).to_pylist(), _with_match(texts, RUN).to_pylist()):
        if not (has_pattern or has_run):
            rows.append([])
            continue
        text = value.as_py()
        found = [(start, kind, stop) for start, kind, stop, _ in pattern_matches(text)] if has_pattern else []
        covered = found.copy()
        for start, stop in random_runs(text, log_odds) if has_run else ():
            if not any(a < stop and start < b for a, _, b in covered):
                found.append((start, len(PATTERNS), stop))
        if found:  # from bytes to code points
            points = np.cumsum(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80)
            place = lambda at: int(points[at - 1]) if at else 0
            found = [{"kind": names[kind], "start": place(start), "stop": place(stop)} for start, kind, stop in sorted(found)]
        rows.append(found)
    return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))]


def find_secrets(documents: DataFrame, log_odds: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``, the spans found in the text: kind, start and stop in code points.

    They are ordered by start, then by kind: assign, access, hex, random. A span of kind random never
    overlaps another. A null text counts as empty and has none. A column of this name is replaced.
    """
    return append_columns(documents, text, "secrets array<struct<kind:string,start:bigint,stop:bigint>>", partial(_scan_batch, log_odds=log_odds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many each pattern found, and all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    samples = count_triples(documents).unionByName(count_triples(generated_secrets(spark), random=True))
    found = find_secrets(documents, train_log_odds(samples))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
    )
