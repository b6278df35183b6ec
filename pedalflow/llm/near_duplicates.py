"""Near-duplicate documents by Order MinHash and banded alignment.

A document's k-mers are its runs of five words, each labelled with how often it occurred before. A
sketch takes the three k-mers that a hash function puts first and keeps them in text order, so it
agrees for texts that share k-mers in the same order. Documents that share a sketch are candidates;
aligning their k-mers inside a diagonal band decides. In each group of candidates one text is compared
with all others first. What that leaves apart is settled in pairs, in large groups only where two texts
also share a k-mer that is rare enough: similar texts always do. Before two texts are aligned, bitmaps
of their k-mers tell most unlike pairs apart, without error.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.arrow_columns import append_columns
from pedalflow.llm.decontamination import WORD_BYTES
from pedalflow.session import run_folder, shared_dir

KMER_WORDS = 5
MIN_SIMILARITY = 0.8
# Of two similar texts' k-mers, counted together, at least this share is common to both.
MIN_COMMON = MIN_SIMILARITY / (1 + MIN_SIMILARITY)
# Two texts of similarity 0.8 share a sketch of 3 k-mers with a chance of about 0.5, so about one pair
# in a million shares none of 20.
SKETCH_KMERS = 3
SKETCHES = 20
# Buckets by sketch with no more texts outside their largest class are settled without rare k-mers.
FEW_OTHERS = 8
# Pairs of a larger bucket are formed in parts of about this many texts, so that no task has them all.
PART_TEXTS = 4096
_CELLS = 1 << 20  # hashes held at a time while sketching

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


# Odd factors: each puts the k-mers, whose hashes are mixed already, in another order.
_SEEDS = _mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = _mixed(np.arange(101, 101 + KMER_WORDS, dtype=np.uint64)) | np.uint64(1)
_BYTES = _mixed(np.arange(1001, 1257, dtype=np.uint64))
_LAST = np.uint64(2**64 - 1)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd number modulo 2**64, and their inverses."""
    factors = int(_ODD), pow(int(_ODD), -1, 2**64)
    return tuple(np.cumprod(np.full(1 << bits, x, dtype=np.uint64)) for x in factors)


def _word_hashes(text: bytes) -> np.ndarray:
    """A polynomial hash of each word, from running sums over the text's bytes."""
    letters = np.frombuffer(b" " + text.translate(WORD_BYTES) + b" ", dtype=np.uint8)
    inside = letters != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    powers, inverses = _powers(len(letters).bit_length())
    sums = _BYTES.take(letters)
    sums *= powers[: len(letters)]
    np.cumsum(sums, out=sums)
    # The inverse takes a word's place in the text out of its hash.
    return _mixed((sums[stops] - sums[starts]) * inverses[starts])


def labelled_kmers(text: bytes) -> np.ndarray:
    """Hashes of a text's k-mers in order, all different; one of all words if there are fewer than five."""
    words = _word_hashes(text)
    n = max(1, len(words) - KMER_WORDS + 1) if len(words) else 0
    kmers = np.zeros(n, dtype=np.uint64)
    for i in range(min(KMER_WORDS, len(words))):
        kmers += words[i : i + n] * _PLACES[i]
    kmers = _mixed(kmers)
    ranked = np.sort(kmers)
    if (ranked[1:] == ranked[:-1]).any():
        order = np.argsort(kmers, kind="stable")
        first = np.concatenate(([True], kmers[order][1:] != kmers[order][:-1]))
        places = np.arange(n)
        earlier = places - np.maximum.accumulate(np.where(first, places, 0))
        kmers[order] = _mixed(kmers[order] + earlier.astype(np.uint64) * _ODD)
    return kmers


def sketches(kmers: np.ndarray) -> np.ndarray:
    """One hash a sketch, of its smallest k-mers in text order."""
    if not len(kmers):
        return kmers
    kept, out = min(SKETCH_KMERS, len(kmers)), []
    step = max(1, _CELLS // len(kmers))
    for start in range(0, SKETCHES, step):
        seeds = _SEEDS[start : start + step]
        ranked, rows = kmers[None, :] * seeds[:, None], np.arange(len(seeds))
        places = np.empty((len(seeds), kept), dtype=np.int64)
        for i in range(kept):
            places[:, i] = ranked.argmin(axis=1)
            ranked[rows, places[:, i]] = _LAST
        places.sort(axis=1)
        key = seeds
        for i in range(kept):
            key = _mixed(key + kmers[places[:, i]])
        out.append(key)
    return np.concatenate(out)


def parities(kmers: np.ndarray) -> np.ndarray:
    """A bitmap in which each k-mer flips one bit, with two to four bits for every k-mer.

    K-mers of both texts cancel out where two bitmaps are combined by exclusive or, so the bits left
    are never more than the k-mers that only one of the texts has.
    """
    bits = max(64, 1 << (2 * len(kmers) - 1).bit_length()) if len(kmers) else 64
    flips = np.bincount((kmers & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Of two texts' k-mers, the share of all that align in order.

    To reach ``MIN_SIMILARITY``, at most a ninth of both texts' k-mers may be left over, and no aligned
    pair is further off the diagonal. Pairs outside that band are not considered.
    """
    total = len(a) + len(b)
    left_over = total * (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    banded = np.abs(in_a - in_b) <= left_over
    in_b = in_b[banded][np.argsort(in_a[banded])]
    if (in_b[1:] > in_b[:-1]).all():
        aligned = len(in_b)
    else:
        ends: list[int] = []  # the last place of the best alignment of each length
        for place in in_b.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned) if total else 0.0


def _sketch_batch(texts: pa.Array) -> list[pa.Array]:
    kmers = [labelled_kmers(x.as_py() or b"") for x in texts.cast(pa.large_binary())]
    rows = [sketches(x).view(np.int64) for x in kmers]
    bitmaps = [parities(x) for x in kmers]
    longs = pa.list_(pa.int64())
    return [pa.array(rows, longs), pa.array(bitmaps, longs), pa.array([len(x) for x in kmers], pa.int64())]


def _kmer_batch(texts: pa.Array) -> list[pa.Array]:
    return [pa.array([labelled_kmers(x.as_py()).view(np.int64) for x in texts], pa.list_(pa.int64()))]


def _similar_batch(pairs: pa.Array) -> list[pa.Array]:
    last, kmers, out = None, None, []
    for pair in pairs:
        a, b = pair["a"].as_py(), pair["b"].as_py()
        if a != last:
            last, kmers = a, labelled_kmers(a)
        out.append(similarity(kmers, labelled_kmers(b)))
    return [pa.array(out, pa.float64())]


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _merged(links: DataFrame) -> DataFrame:
    """class and label: the smallest class among all that are connected with it by links.

    Each step moves every class to the smallest one up to two links away, and the links with them,
    until none is left between different classes.
    """
    folder, labels = run_folder(links.sparkSession, "links"), None
    for turn in count():
        both = links.select("a", "b").union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("b"), F.least("a", "near").alias("near"))
        step = both.join(near, "b").groupBy(F.col("a").alias("class")).agg(F.least("class", F.min("near")).alias("label"))
        step = _stored(step, f"{folder}/{turn}/step")
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("class").alias("label"), F.col("label").alias("next"))
            labels = labels.join(moved, "label", "left").select("class", F.coalesce("next", "label").alias("label"))
            labels = _stored(labels, f"{folder}/{turn}/labels")
        ends = [step.select(F.col("class").alias(end), F.col("label").alias(f"new_{end}")) for end in ("a", "b")]
        links = links.join(ends[0], "a").join(ends[1], "b").where("new_a != new_b").select(
            F.col("new_a").alias("a"), F.col("new_b").alias("b")
        ).distinct()
        links = _stored(links, f"{folder}/{turn}/links")
        if links.isEmpty():
            return labels


def _with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Stored pairs with ``column`` of their texts: b of node, a of head.

    Spark knows the size of stored pairs. It broadcasts few ones, and only what they need of ``texts`` is
    shuffled.
    """
    b = pairs.join(texts.select("node", F.col(column).alias("b")), "node")
    a = texts.select(F.col("node").alias("head"), F.col(column).alias("a")).join(pairs.select("node", "head"), "head")
    return b.join(a, ["node", "head"])


def _may_be_similar(pairs: DataFrame) -> DataFrame:
    """Pairs whose bitmaps a and b leave no more bits than similar texts have k-mers of their own.

    The longer bitmap is folded to the length of the other; texts of similar length need one fold at most.
    """
    halves = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (x, y) -> x ^ y)"
    folded = [f"IF(size({x}) > size({y}), {halves.format(x)}, {x})" for x, y in ("ab", "ba")]
    bits = F.expr(f"aggregate(zip_with({folded[0]}, {folded[1]}, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)")
    own = (F.col("size") + F.col("head_size")) * ((1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY))
    return pairs.where(bits <= own + 1e-6).drop("a", "b", "size", "head_size")


def _members(buckets: DataFrame, folder: str) -> DataFrame:
    """The texts of all buckets that can hold a similar pair.

    Buckets of the same texts would repeat each other's comparisons, so one of them stands for all: the
    one whose k-mer comes first in all its texts. ``shared`` is the number of buckets that a text has in
    common with others: an original has more than its edited copies.
    """
    # Counting and joining read the same shuffled rows, as both use all columns.
    buckets = buckets.repartition("bucket")
    nodes = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"nodes{i}") for i in range(2)]
    # All but a small part of the shorter text's k-mers are common to both.
    shorter = F.max(F.col("rest") >= F.col("size") * (2 * MIN_COMMON) - 1e-6)
    common = (
        buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("rest").alias("rest"), shorter.alias("shorter"), *nodes)
        .where("n > 1 AND shorter").groupBy("n", "nodes0", "nodes1")
        .agg(F.max(F.struct("rest", "bucket"))["bucket"].alias("bucket"), F.count(F.lit(1)).alias("equal")).select("bucket", "equal")
    )
    members = _stored(buckets.join(common, "bucket"), folder)
    return members.drop("equal").join(members.groupBy("node").agg(F.sum("equal").alias("shared")), "node")


def _rare_kmers(bodies: DataFrame) -> DataFrame:
    """Buckets by k-mer that hold every pair of similar texts.

    Each text has its k-mers in one order, the rarest first. From the first k-mer that two texts share,
    both still have all that they have in common: ``rest`` is the number of k-mers from there on that any
    other text has. A text has no part in buckets where that is too few for every text of similar length.
    """
    kmers = append_columns(bodies, "body", "kmers array<bigint>", _kmer_batch).select("node", "size", F.explode("kmers").alias("kmer"))
    frequent = kmers.groupBy("kmer").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ranked = kmers.join(frequent, "kmer").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("texts", "kmer"))).alias("kmers"))
    # The small term is for rounding.
    kept = F.greatest(F.size("kmers") - F.ceil(F.col("size") * MIN_SIMILARITY - 1e-6) + 1, F.lit(0)).cast("int")
    rarest = ranked.select("node", "size", F.size("kmers").alias("most"), F.posexplode(F.slice("kmers", F.lit(1), kept)).alias("place", "rare"))
    return rarest.select(F.col("rare.kmer").alias("bucket"), "node", "size", (F.col("most") - F.col("place")).cast("bigint").alias("rest"))


def _open(members: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """The members of buckets with more than one class, with their class and what is known of the bucket.

    That is the text with most in common with others (head), the largest class, and the numbers of texts
    in all (n) and outside that class (others).
    """
    members = members.select("bucket", "node", "size", "rest", "shared").join(classes, "node").repartition("bucket")
    order = F.struct(-F.col("shared"), F.xxhash64("node", "bucket"), "node", "class", "size", "rest")
    counts = members.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("texts"), F.min(order).alias("head"))
    largest = F.max(F.struct("texts", "class"))
    ends = counts.groupBy("bucket").agg(
        F.min("head").alias("head"), largest["class"].alias("largest"), F.sum("texts").alias("n"), (F.sum("texts") - largest["texts"]).alias("others")
    )
    ends = ends.where("others > 0").withColumn("head", F.expr("struct(head.node, head.class, head.size, head.rest)"))
    return _stored(members.join(ends, "bucket"), folder)


def _candidates(pairs: DataFrame) -> DataFrame:
    """Pairs of different classes that can have enough k-mers in common."""
    enough = F.least("rest", "head.rest") >= (F.col("size") + F.col("head.size")) * MIN_COMMON - 1e-6
    return pairs.where("class != head.class").where(enough).select(
        "node", "class", "size", F.col("head.node").alias("head"), F.col("head.class").alias("head_class"), F.col("head.size").alias("head_size")
    )


def _all_candidates(members: DataFrame) -> DataFrame:
    """Every text outside its bucket's largest class with all others there."""
    members = members.drop("head").withColumn("outside", F.col("class") != F.col("largest")).withColumn("parts", F.expr(f"n div {PART_TEXTS}"))
    heads = members.where("outside").select(
        "bucket", F.struct("node", "class", "size", "rest").alias("head"), F.explode(F.sequence(F.lit(0).cast("bigint"), "parts")).alias("part")
    )
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts") + 1))
    return _candidates(members.join(heads, ["bucket", "part"]).where("NOT outside OR node < head.node"))


def _linked(candidates: DataFrame, classes: DataFrame, bitmaps: DataFrame, bodies: DataFrame, folder: str) -> DataFrame:
    """The class of every text after those of similar candidates are joined. Tables are kept in ``folder``."""
    pairs = _stored(candidates.distinct(), f"{folder}/candidates")
    pairs = _stored(_may_be_similar(_with_both(pairs, bitmaps, "bitmap")), f"{folder}/pairs")
    both = _with_both(pairs, bodies, "body")
    judged = append_columns(
        both.select("class", "head_class", F.struct("a", "b").alias("texts")), "texts", "similarity double", _similar_batch
    )
    links = judged.where(F.col("similarity") >= MIN_SIMILARITY).select(F.col("class").alias("a"), F.col("head_class").alias("b")).distinct()
    links = _stored(links, f"{folder}/links")
    if links.isEmpty():
        return classes
    merged = classes.join(_merged(links), "class", "left").select("node", F.coalesce("label", "class").alias("class"))
    return _stored(merged, f"{folder}/classes")


def near_duplicate_classes(documents: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and class_id, the smallest doc_id among the documents connected by near-duplicate links.

    Equal texts are one class, empty ones included; a document with a null text is alone. Texts without
    words have no near duplicates. Only distinct texts with a common sketch are compared. Large buckets that
    still hold several classes after one text was compared with all others are split by rare k-mers, which
    loses no similar pair.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    folder = run_folder(spark, "near_duplicates")
    column = F.col(text)
    keyed = documents.select("doc_id", F.sha2(column.cast("binary"), 256).alias("digest"), column.alias("text"))
    sketched = _stored(
        append_columns(keyed, "text", "sketches array<bigint>, bitmap array<bigint>, size bigint", _sketch_batch).drop("text"), f"{folder}/sketches"
    )
    texts = _stored(
        sketched.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), *[F.first(x).alias(x) for x in ("sketches", "bitmap", "size")])
        .withColumn("node", F.monotonically_increasing_id()), f"{folder}/texts",
    )
    # Texts of one to seven words have up to three k-mers and share all sketches or none.
    buckets = texts.select(F.explode("sketches").alias("bucket"), "node", "size", F.col("size").alias("rest"))
    members = _members(buckets, f"{folder}/sketched")
    classes = _stored(members.select("node", F.col("node").alias("class")).distinct(), f"{folder}/members")
    # Spark knows the size of a stored table, and need not shuffle all texts where few are wanted.
    wanted = _stored(texts.join(classes, "node").select("digest", "node", "first_id"), f"{folder}/wanted")
    bodies = _stored(
        keyed.join(wanted, "digest").where("doc_id = first_id").dropDuplicates(["node"]).select("node", F.col("text").cast("binary").alias("body")),
        f"{folder}/bodies",
    )
    # Every comparison joins these, so those of texts without candidates are left out once.
    bitmaps = _stored(texts.select("node", "bitmap").join(classes.select("node"), "node"), f"{folder}/bitmaps")
    members = _open(members, classes, f"{folder}/sketched_heads")
    classes = _linked(_candidates(members), classes, bitmaps, bodies, f"{folder}/first")

    members = _open(members.where("node != head.node"), classes, f"{folder}/sketched_rest")
    candidates = _all_candidates(members.where(F.col("others") <= FEW_OTHERS))
    left = _stored(members.where(F.col("others") > FEW_OTHERS).select("node", "size").distinct(), f"{folder}/left")
    if left.isEmpty():
        classes = _linked(candidates, classes, bitmaps, bodies, f"{folder}/second")
    else:
        members = _open(_members(_rare_kmers(bodies.join(left, "node")), f"{folder}/rare"), classes, f"{folder}/rare_heads")
        classes = _linked(candidates.union(_candidates(members)), classes, bitmaps, bodies, f"{folder}/second")
        members = _open(members.where("node != head.node"), classes, f"{folder}/rare_rest")
        classes = _linked(_all_candidates(members), classes, bitmaps, bodies, f"{folder}/third")

    # A text without candidates is a class of its own. All texts are joined by digest only, as the documents are.
    placed = wanted.join(classes, "node").select("digest", "first_id", "class")
    named = placed.groupBy("class").agg(F.min("first_id").alias("class_id"))
    joined = placed.join(named, "class").select("digest", "class_id")
    by_text = texts.select("digest", "first_id").join(joined, "digest", "left").select("digest", F.coalesce("class_id", "first_id").alias("class_id"))
    return sketched.select("doc_id", "digest").join(by_text, "digest", "left").select(
        "doc_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
