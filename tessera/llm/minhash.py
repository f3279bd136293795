"""Near-duplicate documents by word shingles, found through MinHash bands and odd sketches.

Documents that share a band of MinHash values are candidates. An odd sketch folds all
MinHash values of a document into a parity bitmap; the bits in which two bitmaps differ
tell how many values differ, most precisely for high similarities. So a few machine words
reject most candidates, and what is left is confirmed on the full shingle sets.

Only links that join groups are kept, never all pairs of a group. A bucket or group too
large for one task is cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import components
from tessera.llm.texts import map_texts, staged

SHINGLE = 5
#: Hundredths of the union that two sets must share.
SIMILAR = 85
#: At the least similarity a link is missed with a probability of 3e-7.
BANDS, ROWS = 32, 6
SKETCH_BITS = 1024
#: Rows, and shingles, that one task compares at a time.
BLOCK, SHINGLES = 4096, 1 << 20

_SAMPLES = BANDS * ROWS
_RANDOM = np.random.default_rng(11).integers(0, 1 << 63, (3, _SAMPLES), np.uint64)
_XOR, _ODD, _BIT = _RANDOM[0], _RANDOM[1] | np.uint64(1), _RANDOM[2]


def _most_differing(similar: float) -> int:
    """Sketch bits that may differ: what a similarity five standard errors lower would show."""
    least = similar - 5 * math.sqrt(similar * (1 - similar) / _SAMPLES)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * _SAMPLES * (1 - least) / SKETCH_BITS)))


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles: runs of five words, or all words if there are fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - SHINGLE)].tolist()]
    stops = (ends[min(len(words), SHINGLE) - 1 :] - 1).tolist()
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, stops)), np.uint64, len(starts)))


def signatures(texts: list[str]) -> list:
    """Set size, set digest, odd sketch and band values of each text; NULL without words."""
    sets = [shingle_set(t) for t in texts]
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    digests, sketches, bands = ([None] * len(texts) for _ in range(3))
    if len(full):
        hashes, starts = np.concatenate([sets[i] for i in full]), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        least = np.stack([np.minimum.reduceat((hashes ^ x) * a, starts) for x, a in zip(_XOR, _ODD)], axis=1)
        bits = np.zeros((len(full), SKETCH_BITS), np.uint8)
        spots = ((least ^ _BIT) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
        np.bitwise_xor.at(bits, (np.arange(len(full))[:, None], spots), 1)
        packed = np.packbits(bits, axis=1)
        for row, i in enumerate(full):
            digests[i], sketches[i] = xxhash.xxh3_128_digest(sets[i].tobytes()), packed[row].tobytes()
            bands[i] = [xxhash.xxh3_64_intdigest(least[row, k * ROWS : (k + 1) * ROWS].tobytes(), k) - (1 << 63) for k in range(BANDS)]
    return [sizes, pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]


SIGNATURE = [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("sketch", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]


def linked(groups: np.ndarray, sketches: np.ndarray, similar: int, sets: list[frozenset] | None = None) -> list[tuple[int, int]]:
    """Pairs of rows that connect all similar rows of each group; equal ``groups`` stand together.

    Without ``sets`` the sketches alone decide, and they let too many pairs pass rather than too few.
    """
    root, links, most = np.arange(len(groups)), [], _most_differing(similar / 100)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    a, step = np.arange(len(groups)), 0
    while len(a):
        step += 1
        a = a[a + step < len(groups)]
        a = a[groups[a] == groups[a + step]]
        open_ = a[root[a] != root[a + step]]
        close = open_[np.bitwise_count(sketches[open_] ^ sketches[open_ + step]).sum(axis=1) <= most]
        before = len(links)
        for i in close.tolist():
            x, y = top(i), top(i + step)
            if x == y:
                continue
            if sets is not None:
                one, other = sets[i], sets[i + step]
                if 100 * min(len(one), len(other)) < similar * max(len(one), len(other)):
                    continue
                both = len(one & other)
                if 100 * both < similar * (len(one) + len(other) - both):
                    continue
            root[max(x, y)] = min(x, y)
            links.append((i, i + step))
        if len(links) > before:
            while (up := root[root]).tobytes() != root.tobytes():
                root[:] = up
    return links


def _links(members: DataFrame, contents: DataFrame, similar: int) -> DataFrame:
    """(u, v): nodes whose contents ``linked`` joins within a bucket.

    ``members`` has (bucket, node, weight) and ``contents`` (node, sketch, hashes), where hashes
    may be NULL throughout. Small buckets share tasks; of a large one, each pair of blocks is a task.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("weight") / SHINGLES)).cast("int")
    sized = staged(members.select("bucket", "node").join(sizes.select("bucket", "n", "weight", blocks.alias("blocks")), "bucket"), "members")
    load = sized.agg(F.greatest(F.sum("blocks") / BLOCK, F.sum(F.col("blocks") * F.col("weight") / F.col("n")) / SHINGLES)).first()[0]
    tasks = max(1, math.ceil(load or 0)) * 2

    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    met = sized.select("bucket", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = met.select("node", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("node", "ascending")])
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(table.num_rows, -1)
        node, hashes = table.column("node").to_numpy(), table.column("hashes")
        sets = None if hashes.null_count else [frozenset(np.frombuffer(h, np.uint64).tolist()) for h in hashes.to_pylist()]
        found = np.array(linked(table.column("cell").to_numpy(), sketches, similar, sets), np.int64).reshape(-1, 2)
        return pa.table({"u": node[found[:, 0]], "v": node[found[:, 1]]})

    return cells.join(contents, "node").groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(lambda table: compare(table), "u long, v long")


def near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    A text's set holds its distinct five-word shingles, or all its words as one if there are
    fewer. Texts are linked if their sets share at least ``similar`` hundredths of their union;
    component_id is the smallest doc_id that a chain of links reaches, and ``kept`` marks the
    row that has it. NULL texts and texts without words are linked with nothing, nor are rows
    without a doc_id, whose component_id is NULL and which are kept. Repeated rows stay, each
    with the same result; of rows that share a doc_id but not the text, a link of one may count for the others.
    """
    made = staged(map_texts(docs, ["doc_id"], signatures, SIGNATURE), "signatures")
    comparable = F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
    # Equal sets are one node from here on, however many rows have them.
    nodes = staged(made.where(comparable).groupBy("digest").agg(F.min("doc_id").alias("node")), "nodes")
    own = made.where(comparable).join(nodes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["digest"])
    sketched = staged(own.select(F.col("doc_id").alias("node"), "digest", "n_shingles", "sketch", "bands"), "sketches")

    banded = sketched.select(F.explode("bands").alias("bucket"), "node", F.lit(0).alias("weight"))
    loose = staged(components(_links(banded, sketched.select("node", "sketch", F.lit(None).cast("binary").alias("hashes")), similar)), "loose-groups")

    # Only what the sketches hold for similar is compared in full; each text goes to one group.
    hashed = lambda texts: [[s.tobytes() for s in map(shingle_set, texts)]]
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(loose, "node", "left_semi")
    sets = map_texts(texts, ["node"], hashed, [T.StructField("hashes", T.BinaryType())]).join(sketched.select("node", "sketch"), "node")
    grouped = loose.join(sketched.select("node", "n_shingles"), "node").select(F.col("root").alias("bucket"), "node", F.col("n_shingles").alias("weight"))
    joined = components(_links(grouped, sets, similar))

    rooted = nodes.join(joined, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    result = made.where(comparable).select("doc_id", "n_shingles", "digest").join(rooted, "digest").select("doc_id", "n_shingles", "component_id")
    alone = made.where(~comparable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
