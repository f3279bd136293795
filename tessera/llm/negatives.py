"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are searched column by column. For each anchor the columns are read in the order
of the anchor's own largest components, as those move the scores most. After every few
columns the least and the most that the remaining ones can still add bound each score,
and a candidate that can no longer matter leaves the bitmap. The few rows left at the end
have exact scores. Scores are whole numbers, so bounds and ties are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.clustering import LARGEST, SCALE
from tessera.llm.texts import staged

POSITIVES, NEGATIVES = 5, 3
#: Share of a positive's score, in hundredths, that a negative's score lies between.
FROM, UP_TO = 50, 95
#: Anchors that are sent to the tasks at a time.
SLAB = 16_384
#: Vectors scanned together, and columns read between two looks at the bounds.
BLOCK, STEP = 16_384, 8


def usual_length(vectors: DataFrame) -> int:
    """The length that most vectors have."""
    most = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return most.n if most else 0


def comparable(vectors: DataFrame, length: int) -> DataFrame:
    """(vec_id, label, q) with whole-number components, one row for each vec_id.

    Rows with a NULL vec_id, label or vector, or with a NULL, non-finite or huge component,
    are left out, and so are vectors of another length. Of rows that share a vec_id the one
    with the smallest label and vector stands for all.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") == length)
    good = vectors.where(known & fits).select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("q"))
    return good.groupBy("vec_id").agg(F.min(F.struct("label", "q")).alias("v")).select("vec_id", "v.label", "v.q")


class Columns:
    """A block of vectors stored by column, with the least and the largest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(rows.T, dtype=float)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of the rows of ``alive`` that ``keep(least, most)`` never drops."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        least, most = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0.0) for f in (np.minimum, np.maximum))
        score = np.zeros(len(alive))
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            score = score + anchor[read] @ self.columns[np.ix_(read, alive)]
            done = min(at + STEP, len(order))
            stay = keep(score + least[done], score + most[done])
            alive, score = alive[stay], score[stay]
            if not len(alive):
                break
        return alive, score


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:count]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for part in (batch.slice(lo, BLOCK) for lo in range(0, batch.num_rows, BLOCK)):
            q = part.column("q").flatten().to_numpy().reshape(part.num_rows, -1)
            yield Columns(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), q)


class _Found:
    """The best rows so far for each of several searches."""

    def __init__(self, searches: int, count: int):
        self.count, self.ids, self.scores = count, [np.zeros(0, np.int64)] * searches, [np.zeros(0)] * searches

    def least(self, i: int) -> float:
        """A later row must score at least this much."""
        return self.scores[i][-1] if len(self.scores[i]) == self.count else -np.inf

    def add(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate([self.ids[i], ids]), np.concatenate([self.scores[i], scores])
            best = _best(ids, scores, self.count)
            self.ids[i], self.scores[i] = ids[best], scores[best]

    def batches(self) -> Iterator[pa.RecordBatch]:
        search = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.ids])
        if len(search):
            yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(np.concatenate(self.ids)), pa.array(np.concatenate(self.scores).astype(np.int64))], names=["search", "vec_id", "score"])


FOUND = "search long, vec_id long, score long"


def _positives(vectors: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, count: int) -> DataFrame:
    """The closest rows of each anchor's own label, other than itself."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Found(len(ids), count)
        for block in _blocks(batches):
            own = {label: np.flatnonzero(block.labels == label) for label in np.unique(labels)}
            for i, anchor in enumerate(anchors):
                alive = own[labels[i]]
                alive = alive[block.ids[alive] != ids[i]]

                def keep(least, most, floor=found.least(i)):
                    if len(least) > count:
                        floor = max(floor, np.partition(least, len(least) - count)[len(least) - count])
                    return most >= floor

                rows, scores = block.scan(anchor, alive, keep)
                found.add(i, block.ids[rows], scores)
        yield from found.batches()

    return vectors.mapInArrow(search, FOUND)


def _negatives(vectors: DataFrame, labels: np.ndarray, anchors: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> DataFrame:
    """The closest rows of other labels within each window; window i belongs to anchor ``of[i]``."""
    windows = [np.flatnonzero(of == a) for a in range(len(anchors))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Found(len(of), count)
        for block in _blocks(batches):
            others = {label: np.flatnonzero(block.labels != label) for label in np.unique(labels)}
            for a, mine in enumerate(windows):
                if not len(mine):
                    continue
                floors = [max(low[w], found.least(w)) for w in mine]

                def keep(least, most, mine=mine, floors=floors):
                    stay = np.zeros(len(least), bool)
                    for w, floor in zip(mine, floors):
                        sure = least[(least >= floor) & (most <= high[w])]  # inside the window whatever is still unread
                        if len(sure) > count:
                            floor = max(floor, np.partition(sure, len(sure) - count)[len(sure) - count])
                        stay |= (most >= floor) & (least <= high[w])
                    return stay

                rows, scores = block.scan(anchors[a], others[labels[a]], keep)
                for w in mine:
                    inside = (scores >= low[w]) & (scores <= high[w])
                    found.add(w, block.ids[rows[inside]], scores[inside])
        yield from found.batches()

    return vectors.mapInArrow(search, FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, label and embedding; see ``comparable`` for the rows that take
    part. An anchor's positives are its closest rows of the same label. For each of them the
    closest rows of other labels are returned whose score lies between 50 and 95 hundredths
    of the positive's. Higher scores come first, ties by the smaller vec_id. An anchor without
    positives, or a positive without such rows, gives none; so do empty tables.

    Every vector is scanned for each slab of anchors; a slab is what the tasks hold in memory.
    """
    spark = vectors.sparkSession
    length = usual_length(vectors)
    rows = staged(comparable(vectors, length).repartition(spark.sparkContext.defaultParallelism), "comparable")
    asked = staged(comparable(anchors, length).withColumn("slab", F.xxhash64("vec_id")), "anchors")
    slabs = -(-asked.count() // SLAB)
    out = []
    for s in range(slabs):
        slab = asked.where(F.pmod("slab", F.lit(slabs)) == s).orderBy("vec_id").toArrow()
        if not slab.num_rows:
            continue
        ids, labels = slab.column("vec_id").to_numpy(), slab.column("label").to_numpy()
        wanted = np.stack(slab.column("q").to_numpy()).astype(float)
        near = _ranked(_positives(rows, ids, labels, wanted, positives), positives).orderBy("search", "rank").toArrow()  # a few rows for each anchor of the slab
        of, score = near.column("search").to_numpy(), near.column("score").to_numpy()
        low, high = -(-FROM * score // 100), UP_TO * score // 100
        windows = spark.createDataFrame(pa.table({"search": np.arange(len(of)), "anchor_id": ids[of], "positive_id": near.column("vec_id"), "positive_score": score}))
        found = _ranked(_negatives(rows, labels, wanted, of, low, high, negatives), negatives)
        joined = found.join(F.broadcast(windows), "search")
        out.append(staged(joined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not out:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = out[0]
    for part in out[1:]:
        whole = whole.union(part)
    return whole
