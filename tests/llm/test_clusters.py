"""Clustering against a plain version that compares every vector with every centroid in every round."""

import hashlib
import math
import random

import numpy as np

from pedalflow.llm import centroid_clusters
from pedalflow.llm.centroid_clusters import cluster_vectors, starting_centroids, usable_vectors, with_inertia


def plain_clusters(vectors: dict, k: int, rounds: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(near(v)[1], []).append(v)
        centroids = [tuple(sum(x) // len(x) for x in zip(*members[n])) if n in members else c for n, c in enumerate(centroids)]
    return {i: near(v)[::-1] for i, v in vectors.items()}, centroids


def check(spark, rows, k, rounds, size):
    # Extra columns have names that the operator uses itself.
    df = spark.createDataFrame([(i, v, "x", None) for i, v in rows], "vec_id long, vector array<float>, cluster string, id int")
    usable = usable_vectors(df.repartition(3), size)
    assigned, centroids = cluster_vectors(usable, starting_centroids(usable, k), rounds)
    kept = {i: tuple(math.floor(64 * float(np.float32(x))) for x in v) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    want, final = plain_clusters(kept, k, rounds)
    got = with_inertia(assigned, centroids).collect()
    assert {r.id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.inertia == sum(d for _, d in want.values())
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, final[r.cluster])).encode()).hexdigest()


def test_clusters_equal_full_scans(spark, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "BLOCK_ROWS", 40)
    rng = random.Random(5)
    spots = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(spots)]) for i in range(400)]
    # Half of the vectors are the same one; others sit on a coarse grid, where distances tie.
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(400, 800)]
    rows += [(i, [float(rng.randint(-1, 1)) for _ in range(4)]) for i in range(800, 1000)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 3), (1003, [1.0, None, 1.0, 1.0]), (1004, [math.nan] * 4), (1005, [math.inf, 0.0, 0.0, 0.0])]
    check(spark, rows, k=7, rounds=6, size=4)


def test_few_or_no_vectors(spark):
    check(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, -2.0])], k=5, rounds=2, size=2)
    check(spark, [(1, [1.0, 2.0]), (2, [7.0, 2.0])], k=1, rounds=2, size=2)
    empty = usable_vectors(spark.createDataFrame([], "vec_id long, vector array<float>"), 2)
    assigned, centroids = cluster_vectors(empty, starting_centroids(empty, 3), 2)
    assert with_inertia(assigned, centroids).isEmpty()


def test_later_rounds_scan_only_expired_vectors(spark, monkeypatch):
    scans = []
    rescan = centroid_clusters._rescan
    monkeypatch.setattr(centroid_clusters, "_rescan", lambda v, c: scans.append(len(v)) or rescan(v, c))
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-5, 6, (500, 3)), rng.integers(995, 1006, (500, 3))])
    block = centroid_clusters._first_block(list(range(1000)), vectors, np.array([[0, 0, 1], [1000, 1000, 990]]))
    new = np.array([[0, 0, 0], [1000, 1000, 1000]])
    after = centroid_clusters._next_block(block, new, centroid_clusters._drift(np.array([[0, 0, 1], [1000, 1000, 990]]), new))
    assert scans == [1000] and after["scanned"] == 0 and after["clusters"] == block["clusters"]
