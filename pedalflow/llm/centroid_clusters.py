"""Clustering vectors around centroids with exact integer arithmetic.

Vectors are packed once into blocks of a few thousand, and a block keeps its state between rounds:
the cluster of each vector and, for each cluster, a heap of the vectors it holds. A vector's place in
the heap is the gap between its distances to the second nearest and to its own centroid, plus the
drift that its cluster had accumulated when the gap was measured. Drift is how far the centroids have
moved since the start, so a gap has expired once the accumulated drift reaches it. A round pops the
expired vectors off the heaps and compares only those with all centroids again.

Blocks never meet: nothing is shuffled but one sum per cluster, component and task, however many
vectors a cluster holds. Each round's blocks are stored in the shared folder, so a lost executor costs
only its running tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.session import run_folder

SCALE = 64
BLOCK_ROWS = 4096
MAX_COMPONENT = 1 << 26  # keeps every squared distance of up to 2048 components within 64 bits
_MARGIN = 1e-9  # relative room for rounding of distances in double precision

_HEAPS = "heaps array<struct<gap:array<double>,place:array<int>>>"
BLOCK = f"ids array<bigint>, vectors binary, clusters binary, {_HEAPS}, moved array<bigint>, scanned bigint"


def usable_vectors(vectors: DataFrame, size: int, vector: str = "vector", key: str = "vec_id") -> DataFrame:
    """(id, vector) of the rows whose vector has ``size`` components, none of them null or not finite.

    Components become the integers ``floor(64 * x)``. Rows with one of 2 ** 26 or more are left out as
    well, because their distances do not fit 64 bits.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    limit = F.lit(float(MAX_COMPONENT) / SCALE)
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < limit), F.lit(False)))
    sized = vectors.where((F.size(vector) == size) & fits)
    return sized.select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"))


def starting_centroids(vectors: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order; all of them if there are fewer."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(hashed, "vector").select("vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)


def _rescan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smallest number among equals, and the gap to the next."""
    squared = _squared_distances(vectors, centroids)
    nearest = squared.argmin(axis=1)
    if len(centroids) == 1:
        return nearest, np.full(len(vectors), np.inf)
    two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2].astype(np.float64))
    return nearest, (two[:, 1] - two[:, 0]) - _MARGIN * (two[:, 1] + two[:, 0])


def _block(ids: list, vectors: np.ndarray, clusters: np.ndarray, heaps: list, moved: np.ndarray, scanned: int) -> dict:
    stored = [{"gap": [g for g, _ in heap], "place": [p for _, p in heap]} for heap in heaps]
    return {"ids": ids, "vectors": vectors.astype(np.int32).tobytes(), "clusters": clusters.astype(np.int32).tobytes(),
            "heaps": stored, "moved": moved.ravel().tolist(), "scanned": scanned}


def _first_block(ids: list, vectors: np.ndarray, centroids: np.ndarray) -> dict:
    clusters, gaps = _rescan(vectors, centroids)
    heaps: list = [[] for _ in centroids]
    for place, (cluster, gap) in enumerate(zip(clusters.tolist(), gaps.tolist())):
        heaps[cluster].append((gap, place))
    for heap in heaps:
        heapq.heapify(heap)
    moved = np.zeros((len(centroids), vectors.shape[1] + 1), dtype=np.int64)
    np.add.at(moved, clusters, np.column_stack([vectors, np.ones(len(vectors), dtype=np.int64)]))
    return _block(ids, vectors, clusters, heaps, moved, len(vectors))


def _next_block(block: dict, centroids: np.ndarray, drift: np.ndarray) -> dict:
    """Reassign the vectors whose gap the drift has used up; ``moved`` is what clusters win and lose."""
    vectors = np.frombuffer(block["vectors"], dtype=np.int32).reshape(len(block["ids"]), -1).astype(np.int64)
    clusters = np.frombuffer(block["clusters"], dtype=np.int32).copy()
    heaps = [list(zip(h["gap"], h["place"])) for h in block["heaps"]]
    expired: list[int] = []
    for heap, gone in zip(heaps, drift.tolist()):
        while heap and heap[0][0] <= gone:
            expired.append(heapq.heappop(heap)[1])
    moved = np.zeros((len(centroids), vectors.shape[1] + 1), dtype=np.int64)
    if expired:
        rows = np.column_stack([vectors[expired], np.ones(len(expired), dtype=np.int64)])
        np.subtract.at(moved, clusters[expired], rows)
        nearest, gaps = _rescan(vectors[expired], centroids)
        np.add.at(moved, nearest, rows)
        clusters[expired] = nearest
        for place, cluster, gap in zip(expired, nearest.tolist(), (gaps + drift[nearest]).tolist()):
            heapq.heappush(heaps[cluster], (gap, place))
    return _block(block["ids"], vectors, clusters, heaps, moved, len(expired))


def _as_batch(blocks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(blocks, schema=schema)


_SCHEMA = pa.schema([
    ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("clusters", pa.binary()),
    ("heaps", pa.list_(pa.struct([("gap", pa.list_(pa.float64())), ("place", pa.list_(pa.int32()))]))),
    ("moved", pa.list_(pa.int64())), ("scanned", pa.int64()),
])


def _pack(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
            yield _as_batch([_first_block(rows.column("id").to_pylist(), vectors, centroids)], _SCHEMA)


def _advance(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _as_batch([_next_block(batch.slice(i, 1).to_pylist()[0], centroids, drift)], _SCHEMA)


def _assignments(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = batch.column("ids")[i].as_py()
            vectors = np.frombuffer(batch.column("vectors")[i].as_py(), dtype=np.int32).reshape(len(ids), -1).astype(np.int64)
            clusters = np.frombuffer(batch.column("clusters")[i].as_py(), dtype=np.int32)
            distance = np.square(vectors - centroids[clusters]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(clusters), pa.array(distance)], names=["id", "cluster", "distance"])


def _sums(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """What all blocks add to each cluster: the sum of each component, and last the number of vectors."""
    total = F.sum(F.col("moved").cast("decimal(38,0)")).alias("total")
    rows = blocks.select(F.posexplode("moved").alias("at", "moved")).groupBy("at").agg(total).collect()
    sums = np.zeros(shape, dtype=object)
    for row in rows:
        sums[divmod(row["at"], shape[1])] = int(row["total"])
    return sums


def _drift(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """By how much a round can shrink the gaps of each cluster: its own move and the largest other one."""
    moves = np.sqrt(np.square(new - old).sum(axis=1).astype(np.float64)) * (1 + _MARGIN)
    others = [max(np.delete(moves, i), default=0.0) for i in range(len(moves))]
    return moves + np.array(others)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every vector after ``rounds`` updates, and the centroids.

    ``vectors`` holds (id, vector) as ``usable_vectors`` makes them. A round assigns every vector to the
    nearest centroid (of equally near ones, to that with the smallest number) and moves each centroid to
    the mean of its vectors, rounded down; one without vectors stays. The result has a row for every
    row of ``vectors``, repeated ids and null ones included: id, cluster, distance (squared).
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "centroid-clusters")
    if not len(centroids):
        return spark.createDataFrame([], "id bigint, cluster int, distance bigint"), centroids
    blocks = vectors.mapInArrow(partial(_pack, centroids=centroids), BLOCK)
    drift = np.zeros(len(centroids))
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
    for done in range(rounds + 1):
        blocks.write.parquet(f"{folder}/round-{done}")
        blocks = spark.read.schema(BLOCK).parquet(f"{folder}/round-{done}")
        if done == rounds:
            break
        sums = sums + _sums(blocks, sums.shape)
        new = np.array([s[:-1] // s[-1] if s[-1] else c for s, c in zip(sums, centroids)]).astype(np.int64)
        drift = drift + _drift(centroids, new)
        centroids = new
        blocks = blocks.mapInArrow(partial(_advance, centroids=centroids, drift=drift), BLOCK)
    return blocks.select("ids", "vectors", "clusters").mapInArrow(
        partial(_assignments, centroids=centroids), "id bigint, cluster int, distance bigint"
    ), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the summed distances of each cluster and of all, and a digest of the cluster's centroid.

    The joined table has one row for each centroid.
    """
    spark = assigned.sparkSession
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string")
    total = F.sum("cluster_inertia").over(Window.partitionBy()).cast("bigint")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    clusters = sums.select("cluster", "cluster_inertia", total.alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster")


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 16, rounds: int = 3, size: int = 64) -> DataFrame:
    """Clusters of all usable embeddings, with the quality of each cluster."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), size, vector="embedding")
    assigned, centroids = cluster_vectors(vectors, starting_centroids(vectors, k), rounds)
    return with_inertia(assigned, centroids).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
