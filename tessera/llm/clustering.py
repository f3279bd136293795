"""K-means of integer vectors, with the dimensions dealt out over tasks.

Vectors are packed into chunks and each chunk is cut into blocks of columns. A task
holds one block: it works out the part of every squared distance that its columns
give, against its slice of the centroids alone. Adding the parts of a chunk gives the
whole distances, and so the nearest centroid of each vector. That choice goes back to
the blocks, where every shard of the dimensions updates its own slice of the centroids.
All arithmetic is on whole numbers, so neither partitioning nor order changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import staged

CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
#: Whole numbers per unit of a component.
SCALE = 256
#: Vectors packed together, and columns that one task holds of them.
CHUNK, COLUMNS = 4096, 32
#: Beyond this, a squared distance would not fit in 64 bits.
LARGEST = 1 << 20
#: Below this size of components, sums of their products are exact in floating point.
EXACT = 1 << 22


def quantized(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, q): components as whole numbers, of the vectors that have ``dimensions`` finite ones."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))  # NaN is larger than any number
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where((F.size("embedding") == dimensions) & fits).select("vec_id", whole.alias("q"))


def _packed(vectors: DataFrame) -> DataFrame:
    """(chunk, ids, blocks): up to ``CHUNK`` vectors a row, one binary value per block of columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo in range(0, batch.num_rows, CHUNK):
                part = batch.slice(lo, CHUNK)
                rows = part.column("q").flatten().to_numpy().reshape(part.num_rows, -1)
                blocks = [rows[:, c : c + COLUMNS].tobytes() for c in range(0, rows.shape[1], COLUMNS)]
                yield pa.RecordBatch.from_pydict({"chunk": [number], "ids": [part.column("vec_id")], "blocks": [blocks]}, PACKED)
                number += 1

    return vectors.mapInArrow(pack, "chunk long, ids array<long>, blocks array<binary>")


PACKED = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])


def partial_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centre over the columns given, exactly."""
    largest = max(np.abs(rows).max(initial=0), np.abs(centres).max(initial=0))
    if largest * largest * rows.shape[1] < EXACT**2 // 256:
        rows, centres = rows.astype(float), centres.astype(float)
    return ((rows**2).sum(axis=1)[:, None] - 2 * (rows @ centres.T) + (centres**2).sum(axis=1)).astype(np.int64)


def _distances(slices: RDD, centres: np.ndarray, parts: int) -> RDD:
    """(chunk, squared distances of its vectors to all centroids)."""

    def measure(item):
        (chunk, block), rows = item
        return chunk, partial_distances(rows, centres[:, block * COLUMNS :][:, :COLUMNS])

    return slices.map(measure).reduceByKey(add, parts)


def _updated(slices: RDD, nearest: RDD, centres: np.ndarray, parts: int) -> np.ndarray:
    """The centroids moved to the middle of their vectors; each block of columns gives its own slice."""
    blocks, clusters = -(-centres.shape[1] // COLUMNS), len(centres)

    def total(item):
        (_, block), (rows, chosen) = item
        sums = np.zeros((clusters, rows.shape[1] + 1), np.int64)
        np.add.at(sums, chosen, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        return block, sums

    # Dealt out like the slices, so that the join leaves those where they are.
    sent = nearest.flatMap(lambda item: [((item[0], b), item[1]) for b in range(blocks)]).partitionBy(parts)
    moved = centres.copy()
    for block, sums in slices.join(sent, parts).map(total).reduceByKey(add, min(parts, blocks)).collect():  # clusters x dimensions numbers
        counts, held = sums[:, -1], sums[:, -1] > 0
        moved[held, block * COLUMNS : block * COLUMNS + sums.shape[1] - 1] = sums[held, :-1] // counts[held, None]
    return moved


def clusters(vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: str = "2:") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector used.

    Components become ``floor(256 * x)``. Vectors of another length, and those with a NULL,
    non-finite or huge (2^20 or more) component, are left out. The first centroids are the
    vectors with the smallest SHA-256 of ``seed`` and vec_id; without a vec_id they come last.
    Ties go to the smaller cluster number. Repeated rows count each by itself; where they share a
    vec_id, the smaller vector is the earlier centroid. With fewer vectors than ``count`` there
    are as many clusters as vectors, and without any there are no rows.
    """
    spark = vectors.sparkSession
    good = quantized(vectors, dimensions)
    first = good.orderBy(F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "q").limit(count).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centres = np.array([r.q for r in first], np.int64)

    packed = staged(_packed(good), "packed-vectors")
    parts = max(spark.sparkContext.defaultParallelism, packed.count() // 4)
    unpack = lambda r: ((r.chunk, r.block), np.frombuffer(r.rows, np.int64).reshape(r.n, -1))
    rows = packed.select("chunk", F.size("ids").alias("n"), F.posexplode("blocks").alias("block", "rows"))
    slices = rows.rdd.map(unpack).partitionBy(parts).persist()
    for _ in range(rounds):
        nearest = _distances(slices, centres, parts).mapValues(lambda d: d.argmin(axis=1))
        centres = _updated(slices, nearest, centres, parts)

    chosen = _distances(slices, centres, parts).map(lambda item: (item[0], item[1].argmin(axis=1).tolist(), item[1].min(axis=1).tolist()))
    labels = staged(spark.createDataFrame(chosen, "chunk long, cluster array<int>, distance array<long>"), "clusters")
    slices.unpersist()
    each = packed.select("chunk", "ids").join(labels, "chunk").select(F.explode(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")).alias("v")).select("v.*")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres.tolist())]
    sums = labels.select(F.explode(F.arrays_zip("cluster", "distance")).alias("v")).groupBy("v.cluster").agg(F.sum("v.distance").alias("cluster_inertia"))
    totals = sums.crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia"))))  # one row
    named = totals.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    return each.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
