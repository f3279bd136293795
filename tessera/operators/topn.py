"""Top-n search that skips blocks of documents which cannot reach the n-th score.

Documents are arranged by length, as a term weighs less in a longer one, and cut into blocks.
For every term and block the largest weight is known. The sum over a search's terms bounds what
any document of the block can score. Blocks are scored from the highest bound down, until the
next bound is below the n-th score found: what is left cannot matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 64
DIGITS = 6
#: Weights that the tasks hold at a time, some 12 bytes each; a larger corpus is searched in parts.
PART_WEIGHTS = 8_000_000


def rounded(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 10**DIGITS + 0.5) / 10**DIGITS


class BlockIndex:
    """Positive weights of terms in documents: columns term, code_id, dl and weight."""

    def __init__(self, weights: pa.Table, blocks: int = BLOCKS):
        codes, first, of = np.unique(weights.column("code_id").to_numpy(), return_index=True, return_inverse=True)
        order = np.lexsort((codes, weights.column("dl").to_numpy()[first]))
        place = np.empty(len(codes), np.int32)
        place[order] = np.arange(len(codes))
        self.codes, self.size = codes[order], max(1, -(-len(codes) // blocks))
        terms = weights.column("term").combine_chunks().dictionary_encode()
        self.numbers = {t: i for i, t in enumerate(terms.dictionary.to_pylist())}
        term, at = terms.indices.to_numpy().astype(np.int64), place[of]
        order = np.lexsort((at, term))
        self.at, self.weight = at[order], weights.column("weight").to_numpy()[order].astype(float)
        cell = term[order] * blocks + self.at // self.size
        self.starts = np.searchsorted(cell, np.arange(len(self.numbers) * blocks + 1))
        self.most = np.zeros(len(self.numbers) * blocks)
        np.maximum.at(self.most, cell, self.weight)
        self.most, self.blocks = self.most.reshape(-1, blocks), blocks
        #: Weights added up so far.
        self.scored = 0

    def search(self, terms: list[str], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes and rounded scores of the best documents with any of the distinct ``terms``, ties to the smaller code."""
        known = [self.numbers[t] for t in terms if t in self.numbers]
        codes, scores = np.zeros(0, np.int64), np.zeros(0)
        if not known or count < 1:
            return codes, scores
        bounds = self.most[known].sum(axis=0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            # A sum in another order may differ in its last digit, so a bound counts with a little more.
            if not bounds[block] or len(codes) == count and rounded(bounds[block] + 1e-9) < scores[-1]:
                break
            total, base = np.zeros(self.size), block * self.size
            for term in known:
                lo, hi = self.starts[term * self.blocks + block], self.starts[term * self.blocks + block + 1]
                total[self.at[lo:hi] - base] += self.weight[lo:hi]
                self.scored += int(hi - lo)
            found = np.flatnonzero(total)
            codes, scores = np.concatenate([codes, self.codes[base + found]]), np.concatenate([scores, rounded(total[found])])
            best = np.lexsort((codes, -scores))[:count]
            codes, scores = codes[best], scores[best]
        return codes, scores


def top_matches(weights: DataFrame, queries: DataFrame, part_weights: int = PART_WEIGHTS) -> DataFrame:
    """(query_id, rank_pos, code_id, score): the best ``top_n`` documents of each query.

    ``weights`` has term, code_id, dl and weight; ``queries`` has query_id, top_n and its distinct
    terms. The score is the sum of the weights of the terms found, rounded to 6 digits.
    """
    spark = weights.sparkSession
    weights = weights.checkpoint()
    parts = max(1, -(-weights.count() // part_weights))
    found = []
    for k in range(parts):
        shared = spark.sparkContext.broadcast(BlockIndex(weights.filter(F.pmod(F.xxhash64("code_id"), F.lit(parts)) == k).toArrow()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                asked = zip(batch.column("terms").to_pylist(), batch.column("top_n").to_pylist())
                hits = [shared.value.search(terms, count or 0) for terms, count in asked]
                sizes = [len(codes) for codes, _ in hits]
                if sum(sizes):
                    rank = np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes])
                    codes, scores = (np.concatenate(x) for x in zip(*hits))
                    of = np.repeat(np.arange(len(sizes)), sizes)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("query_id").take(pa.array(of)), batch.column("top_n").take(pa.array(of)), pa.array(rank), pa.array(codes), pa.array(scores)],
                        names=["query_id", "top_n", "rank_pos", "code_id", "score"],
                    )

        found.append(queries.select("query_id", "top_n", "terms").mapInArrow(search, "query_id long, top_n int, rank_pos int, code_id long, score double"))
    every = found[0]
    if parts > 1:
        for part in found[1:]:
            every = every.unionByName(part)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "code_id")
        every = every.withColumn("rank_pos", F.row_number().over(order)).filter(F.col("rank_pos") <= F.col("top_n"))
    return every.select("query_id", "rank_pos", "code_id", "score")
