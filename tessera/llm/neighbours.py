"""Nearest neighbours by inner product through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its leaf. A
query walks the tree best bin first: a priority queue holds the open branches by how
well their centres match, and leaves are visited in that order. How many leaves it takes
is calibrated against exact answers within the sample, widening the visits step by step
until the wanted recall is reached. Visited leaves are searched completely.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.texts import staged

SAMPLE = 50_000
BRANCHES = 8
#: Vectors that a leaf should hold, and that one task searches at a time.
LEAF, BLOCK = 1024, 8192
NEAREST = 20
RECALL = 0.97
CALIBRATION = 256


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that can be compared: finite, not all zero, without
    NULLs, and as long as most vectors are. Others take no part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual.n if usual else 0))


@dataclass
class Tree:
    """Node 0 is the root; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf whose centres lie nearest on the way down."""
        at = np.zeros(len(vectors), np.int64)
        queue = [(0, np.arange(len(vectors)))]
        while queue:
            node, rows = queue.pop()
            if not self.children[node] or not len(rows):
                at[rows] = node
                continue
            centres = np.stack([self.centres[c] for c in self.children[node]])
            best = (vectors[rows] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            queue += [(c, rows[best == i]) for i, c in enumerate(self.children[node])]
        return at

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, the most promising branch first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for c in self.children[node]:
                heapq.heappush(queue, (-float(self.centres[c] @ query), c))


def grow(sample: np.ndarray, leaf: int, seed: int = 7) -> Tree:
    """Split the sample by k-means until no node holds more than ``leaf`` vectors."""
    tree, rng = Tree([np.zeros(sample.shape[1])], [[]]), np.random.default_rng(seed)
    queue = [(0, np.arange(len(sample)))]
    while queue:
        node, rows = queue.pop()
        if len(rows) <= leaf:
            continue
        points = sample[rows]
        centres = points[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(12):
            nearest = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            centres = np.stack([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        nearest = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        if len(np.unique(nearest)) < 2:
            continue  # copies of one vector stay together
        for i in np.unique(nearest):
            tree.children[node].append(len(tree.centres))
            queue.append((len(tree.centres), rows[nearest == i]))
            tree.centres.append(centres[i])
            tree.children.append([])
    return tree


def calibrate(tree: Tree, sample: np.ndarray, nearest: int, recall: float) -> int:
    """Leaves to visit so that the sample's own queries find ``recall`` of their true neighbours."""
    queries = np.linspace(0, len(sample) - 1, min(CALIBRATION, len(sample))).astype(int)
    leaf, visits, leaves = tree.leaf_of(sample), 1, sum(not c for c in tree.children)
    rank = []
    for q in queries:
        scores = sample @ sample[q]
        scores[q] = -np.inf
        true = np.argsort(-scores)[: min(nearest, len(sample) - 1)]
        order = {node: i for i, node in enumerate(tree.visit(sample[q]))}
        rank.append([order[leaf[t]] for t in true])
    places = np.array(rank)
    while visits < leaves and places.size and (places < visits).mean() < recall:
        visits += 1 + visits // 8
    return min(visits, leaves)


def _top(queries: pa.Table, block: pa.Table, nearest: int) -> pa.Table:
    """The best ``nearest`` vectors of one block for each query, ties to the smaller id."""
    stack = lambda t: np.stack(t.column("embedding").to_numpy())
    out: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and block.num_rows:
        ids, vectors, asked, wanted = block.column("vec_id").to_numpy(), stack(block), queries.column("query_id").to_numpy(), stack(queries)
        for lo in range(0, len(asked), 256):
            part, own = wanted[lo : lo + 256], asked[lo : lo + 256]
            scores = part @ vectors.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            keep = min(nearest, len(ids))
            least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
            q, v = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0))))[:, None]) & np.isfinite(scores))
            # The same sum for equal vectors wherever they stand, so that ties are ties.
            exact = np.concatenate([np.zeros(0), *((part[q[k : k + 50_000]] * vectors[v[k : k + 50_000]]).sum(axis=1) for k in range(0, len(q), 50_000))])
            order = np.lexsort((ids[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            out.append((own[q][place < nearest], ids[v][place < nearest], exact[place < nearest]))
    columns = [np.concatenate([o[i] for o in out]) if out else np.zeros(0, kind) for i, kind in enumerate((np.int64, np.int64, np.float64))]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, recall: float = RECALL, sample_rows: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for every query.

    Both tables have vec_id and embedding. A query never finds rows with its own id.
    Equal scores rank by the smaller vec_id; repeated rows are found as often as they
    occur. Without usable vectors or queries there are no rows.
    """
    spark = vectors.sparkSession
    good = staged(usable(vectors), "vectors")
    n = good.count()
    chosen = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    sample = np.stack(chosen.column(0).to_numpy()) if n else np.zeros((0, 1))
    tree = grow(sample, max(8, LEAF * len(sample) // max(1, n)))
    visits = calibrate(tree, sample, nearest, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.leaf_of(np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["vec_id", "embedding", "leaf"])

    filed = staged(good.mapInArrow(file, "vec_id long, embedding array<double>, leaf long"), "leaves")
    counts = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}  # a row per leaf of the sample's tree
    # Neighbouring leaves are searched together, so a query gets one answer from all of them.
    shelf, blocks, before = {}, {}, 0
    for leaf in sorted(counts):
        shelf[leaf], before = before // BLOCK, before + counts[leaf]
        blocks[shelf[leaf]] = blocks.get(shelf[leaf], 0) + counts[leaf]
    blocks = {k: -(-c // BLOCK) for k, c in blocks.items()}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shelves, parts = [], [], []
            for i, query in enumerate(batch.column("embedding").to_numpy(zero_copy_only=False)):
                held, wanted = 0, set()
                for seen, leaf in enumerate(tree.visit(query)):
                    if seen >= visits and held > nearest:
                        break
                    held += counts.get(leaf, 0)
                    if leaf in shelf:
                        wanted.add(shelf[leaf])
                for k in sorted(wanted):
                    rows += [i] * blocks[k]
                    shelves += [k] * blocks[k]
                    parts += range(blocks[k])
            asked = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(shelves, pa.int64()), pa.array(parts, pa.int64())], names=["query_id", "embedding", "shelf", "block"])

    asked = usable(queries).join(filed.select(F.size("embedding").alias("n")).limit(1), F.size("embedding") == F.col("n"), "left_semi")
    probes = asked.repartition(spark.sparkContext.defaultParallelism).mapInArrow(ask, "query_id long, embedding array<double>, shelf long, block long")
    of_leaf = spark.createDataFrame([(leaf, k, blocks[k]) for leaf, k in shelf.items()], "leaf long, shelf long, blocks long")
    dealt = filed.join(F.broadcast(of_leaf), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    found = probes.groupBy("shelf", "block").cogroup(dealt.groupBy("shelf", "block")).applyInArrow(
        lambda q, b: _top(q, b, nearest), "query_id long, vec_id long, score double"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
