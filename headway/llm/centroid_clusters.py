"""Clusters of vectors around centroids, with the columns of the vectors spread over tasks.

Lloyd's algorithm assigns every vector to the nearest centroid and moves each centroid to the mean
of its vectors, in turn. Here a task holds a chunk of vectors but only a block of their columns: it
computes exact partial distances to the same columns of the centroids, the partial distances of a
chunk are added up where its nearest centroids are chosen, and every block then averages its own
columns. Vectors of any width fit, and only distances and cluster numbers travel in each round.

All arithmetic is on 64-bit integers, so results don't depend on the order of addition. Vectors
must be small enough for that: a squared distance must stay below 2^63.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import stored
from headway.sources.tables import data_table

#: Columns that one task compares at a time.
BLOCK = 32
#: Vectors in a chunk, at most.
CHUNK = 4_096


def _bytes(rows: np.ndarray) -> bytes:
    return np.ascontiguousarray(rows, "<i8").tobytes()


def _blocks(width: int):
    """Cut vectors into chunks of rows and blocks of columns; block 0 also carries the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, len(batch), CHUNK):
                ids, vectors = (c.slice(first, CHUNK) for c in batch.columns)
                rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                cuts = range(0, width, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([chunk] * len(cuts), pa.int64()),
                        pa.array(range(len(cuts)), pa.int32()),
                        pa.array([len(rows)] * len(cuts), pa.int32()),
                        pa.array([ids.to_pylist()] + [None] * (len(cuts) - 1), pa.list_(ids.type)),
                        pa.array([_bytes(rows[:, c : c + BLOCK]) for c in cuts], pa.binary()),
                    ],
                    ["chunk", "block", "n", "ids", "data"],
                )
                chunk += 1

    return run


def _partial_distances(centroids: np.ndarray):
    """Squared distances of a chunk to every centroid over the columns of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block, n, data in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                rows = np.frombuffer(data, "<i8").reshape(n, -1)
                part = centroids[:, block * BLOCK : (block + 1) * BLOCK]
                out.append(_bytes(np.stack([((rows - c) ** 2).sum(1) for c in part])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out, pa.binary())], ["chunk", "n", "distances"])

    return run


def _nearest(key: tuple[pa.Scalar], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the blocks of a chunk; a tie goes to the smaller centroid number."""
    total = 0
    for part in parts:
        for n, data in zip(part.column("n").to_pylist(), part.column("distances").to_pylist()):
            total = total + np.frombuffer(data, "<i8").reshape(-1, n)
    cluster = total.argmin(0)
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()], pa.int64()), pa.array([cluster.astype("<i4").tobytes()], pa.binary()), pa.array([_bytes(total.min(0))], pa.binary())],
        ["chunk", "clusters", "distances"],
    )


def _column_sums(centroids: int):
    """Per block of a task: for each cluster its number of vectors and the sum of each column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, n, data, clusters in zip(*(batch.column(i).to_pylist() for i in range(4))):
                rows = np.frombuffer(data, "<i8").reshape(n, -1)
                cluster = np.frombuffer(clusters, "<i4")
                own = sums.setdefault(block, np.zeros((centroids, rows.shape[1] + 1), np.int64))
                for k in np.unique(cluster):
                    own[k, 1:] += rows[cluster == k].sum(0)
                    own[k, 0] += np.count_nonzero(cluster == k)
        for block, own in sums.items():
            k, column = np.indices((centroids, own.shape[1] - 1)).reshape(2, -1)
            columns = [k, column + block * BLOCK, own[:, 1:].ravel(), own[k, 0]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["cluster", "column", "total", "n"])

    return run


def first_centroids(vectors: DataFrame, count: int, seed: int = 3) -> np.ndarray:
    """The vectors whose id, after the seed and a colon, has the smallest SHA-256 digests."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(digest, "vector").limit(count).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors(vec_id, vector)``, arrays of longs as wide as ``centroids``, to clusters.

    Returns ``(vec_id, cluster, distance)`` with squared distances, one row per row of ``vectors``,
    and the centroids after ``rounds`` rounds. A centroid without vectors stays where it is. Ids
    may be null or repeated.

    The blocks are written once and then kept by the executors, partitioned by block and chunk, so
    a round moves no vectors; a lost executor's part is read again from the written table.
    """
    width = centroids.shape[1]
    id_type = dict(vectors.dtypes)["vec_id"]
    schema = f"chunk long, block int, n int, ids array<{id_type}>, data binary"
    table = stored(vectors.select("vec_id", "vector").mapInArrow(_blocks(width), schema))
    cuts = -(-width // BLOCK)
    held = table.drop("ids").repartition("block", "chunk").persist(StorageLevel.MEMORY_AND_DISK)
    blocks = held.select("chunk", "block", "n", "data")

    def assigned() -> DataFrame:
        partial = blocks.mapInArrow(_partial_distances(centroids), "chunk long, n int, distances binary")
        return partial.groupBy("chunk").applyInArrow(_nearest, "chunk long, clusters binary, distances binary")

    for _ in range(rounds):
        numbers = assigned().select("chunk", "clusters", F.explode(F.sequence(F.lit(0), F.lit(cuts - 1))).alias("block"))
        rows = blocks.join(numbers, ["block", "chunk"]).select("block", "n", "data", "clusters")
        sums = rows.mapInArrow(_column_sums(len(centroids)), "cluster long, column long, total long, n long")
        sums = sums.groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        means = sums.where("n > 0").selectExpr("cluster", "column", "(total - pmod(total, n)) div n as mean")
        moved = centroids.copy()
        # As many rows as the centroids have components.
        for r in means.collect():
            moved[r.cluster, r.column] = r.mean
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    ids = table.where("block = 0").select("chunk", "ids")
    found = assigned().join(ids, "chunk").mapInArrow(_rows, f"vec_id {id_type}, cluster int, distance long")
    result = stored(found)
    held.unpersist()
    return result, centroids


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            clusters, distances = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in ((1, "<i4"), (2, "<i8")))
            yield pa.RecordBatch.from_arrays([batch.column(3)[i].values, pa.array(clusters), pa.array(distances)], ["vec_id", "cluster", "distance"])


def whole_vectors(embeddings: DataFrame, width: int, scale: int = 1_024) -> DataFrame:
    """``(vec_id, vector)`` with components times ``scale``, rounded down to integers.

    Vectors of another width and those with a null, NaN or infinite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    good = embeddings.where((F.size(x) == width) & F.forall(x, number))
    return good.select("vec_id", F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("vector"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of ``embeddings`` after ten rounds, with their inertia and centroids.

    Inertia is the sum of squared distances, over a cluster and over all vectors. Each row also
    carries a digest of its centroid's components. Without any vector the result is empty.
    """
    vectors = whole_vectors(data_table(spark, data_dir, "embeddings"), 64)
    start = first_centroids(vectors, 8)
    if not len(start):
        start = np.zeros((1, 64), np.int64)
    found, centroids = cluster_vectors(vectors, start, 10)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [
        (k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
        for k, c in enumerate(centroids)
    ]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # A row per centroid.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
