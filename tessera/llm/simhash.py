"""Near-duplicate documents by the distance of 64-bit SimHash fingerprints.

Fingerprints within ``max_bits`` (3) of each other agree in at least one of their four
16-bit blocks, so the search runs per shared block: an upper node of the index, whose
bits are common to all fingerprints below it. Inside, fingerprints are sorted by Gray
rank, which puts codes with few differing bits side by side; runs of neighbours form
nodes that hold the bits all members share. Two nodes whose shared bits already differ
too often are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import components
from tessera.llm.texts import map_texts, staged

SHINGLE = 3
MAX_BITS = 3
SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
#: Fingerprints that one search handles; groups are made this large, and larger ones are split again.
GROUP = 2048
FAN = 4
PAIRS = 1 << 20


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """One fingerprint per text: a bit is set if more than half of the shingles' hashes have it."""
    out = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[: max(0, len(words) - SHINGLE)].tolist()]
        stops = (ends[min(len(words), SHINGLE) - 1 :] - 1).tolist()
        digest = xxhash.xxh64_digest
        counts = np.zeros(64, np.int64)
        for lo in range(0, len(starts), 1 << 16):
            hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[lo : lo + (1 << 16)], stops[lo : lo + (1 << 16)])])
            counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(2 * counts > len(starts)).view(">i8")[0]
    return [out]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _nodes(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of (pattern, differing bits), leaves first; each node covers ``FAN`` below it."""
    levels = [(codes, np.zeros_like(codes))]
    while len(levels[-1][0]) > FAN:
        pattern, differing = levels[-1]
        first = np.arange(0, len(pattern), FAN)
        spread = differing | (pattern ^ np.repeat(pattern[first], FAN)[: len(pattern)])
        levels.append((pattern[first], np.bitwise_or.reduceat(spread, first)))
    return levels


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the components of a[i] and b[i] together; label holds the smallest member."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return
        a, b = a[differ], b[differ]
        np.minimum.at(label, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up


def linked(codes: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each distinct code of an array in Gray order, the first member of its component.

    Components join codes within ``max_bits``; only they are kept, never all pairs.
    """
    label = np.arange(len(codes))
    levels = _nodes(codes)
    top = np.arange(len(levels[-1][0]))
    i, j = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    stack = [(len(levels) - 1, i[i <= j], j[i <= j])]
    while stack:
        level, i, j = stack.pop()
        if len(i) > PAIRS:
            stack += [(level, i[k : k + PAIRS], j[k : k + PAIRS]) for k in range(0, len(i), PAIRS)]
            continue
        pattern, differing = levels[level]
        apart = np.bitwise_count((pattern[i] ^ pattern[j]) & ~(differing[i] | differing[j]))
        i, j = i[apart <= max_bits], j[apart <= max_bits]
        if not level:
            _join(label, i, j)
            continue
        width = FAN**level
        first = np.arange(0, len(codes), width)
        low, high = np.minimum.reduceat(label, first), np.maximum.reduceat(label, first)
        open_ = (low[i] != high[i]) | (low[j] != high[j]) | (low[i] != low[j])
        i, j = i[open_], j[open_]
        step = max(1, PAIRS // FAN**2)
        below = len(levels[level - 1][0])
        x, y = (v.ravel() for v in np.meshgrid(np.arange(FAN), np.arange(FAN), indexing="ij"))
        for k in range(0, len(i), step):
            a = (i[k : k + step, None] * FAN + x).ravel()
            b = (j[k : k + step, None] * FAN + y).ravel()
            inside = (a < b) | ((a == b) & (level > 1))
            inside &= (a < below) & (b < below)
            stack.append((level - 1, a[inside], b[inside]))
    return label


def _links_of_group(table: pa.Table) -> pa.Table:
    codes = np.unique(table.column("code").to_numpy().view(np.uint64))
    codes = codes[np.argsort(gray_rank(codes))]
    label = linked(codes)
    child = np.flatnonzero(label != np.arange(len(codes)))
    return pa.table({"u": codes[child].view(np.int64), "v": codes[label[child]].view(np.int64)})


def _bits(code, start: int, width: int):
    """``width`` bits of a long column from bit ``start`` (0: lowest)."""
    return F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << width) - 1))


def near_links(codes: DataFrame, n: int, group: int = GROUP) -> DataFrame:
    """Links (u, v) that connect all of the ``n`` distinct ``code`` values within 3 bits.

    Each code goes to one group per block, by as many of the block's bits as make groups
    of about ``group`` codes. A group that is still larger than eight times that is split
    by twelve more shared bits: of the 48 other bits, one quarter must agree too.
    """
    width = min(BLOCK_BITS, max(0, (max(1, n) // group).bit_length()))
    block = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), _bits("code", 16 * i + 16 - width, width).alias("bits")) for i in range(BLOCKS)]))
    grouped = codes.select("code", block.alias("k")).select("code", "k.block", "k.bits")
    large = grouped.groupBy("block", "bits").count().where(F.col("count") > 8 * group)  # of at most 4 x 2^16 groups
    marked = grouped.join(F.broadcast(large), ["block", "bits"], "left")
    rest = F.when(F.col("block") == 0, F.shiftrightunsigned("code", 16))
    for i in range(1, BLOCKS):
        low = F.col("code").bitwiseAND(F.lit((1 << 16 * i) - 1))
        rest = rest.when(F.col("block") == i, low.bitwiseOR(F.shiftleft(F.shiftrightunsigned(F.shiftrightunsigned("code", 16 * i), 16), 16 * i)))
    split = F.array(*[F.struct(F.lit(i).alias("part"), _bits("rest", 12 * i, 12).alias("more")) for i in range(4)])
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("more")))
    # A split group needs the whole block shared, as only then the other 48 bits hold all differences.
    own = F.when(F.col("count").isNull(), F.lit(0).cast("long")).otherwise(_block_value())
    spread = marked.withColumn("rest", rest).select(
        "code", "block", "bits", own.alias("own"), F.explode(F.when(F.col("count").isNull(), whole).otherwise(split)).alias("s")
    )
    return spread.groupBy("block", "bits", "own", "s").applyInArrow(_links_of_group, "u long, v long")


def _block_value():
    value = F.lit(None).cast("long")
    for i in range(BLOCKS):
        value = F.when(F.col("block") == i, _bits("code", 16 * i, 16)).otherwise(value)
    return value


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, code) of every row; a NULL text or one without words has code 0."""
    return map_texts(docs, ["doc_id"], fingerprints, [T.StructField("code", T.LongType())])


def _rooted(made: DataFrame) -> DataFrame:
    """(code, least, root): each distinct code of a staged table of (doc_id, code), its
    smallest doc_id, and the code that names its component."""
    codes = staged(made.groupBy("code").agg(F.min("doc_id").alias("least")), "codes")
    roots = components(near_links(codes.select("code"), codes.count())).withColumnRenamed("node", "code")
    return codes.join(roots, "code", "left").select("code", "least", F.coalesce("root", "code").alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Rows belong together if a chain of fingerprints within 3 bits connects them;
    component_id is the smallest doc_id among them. Rows with a NULL doc_id take part,
    and component_id is NULL where a component has no other rows. Repeated rows stay.
    """
    made = staged(with_fingerprints(docs), "fingerprints")
    rooted = _rooted(made)
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("code", "component_id")
    return made.join(named, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns: one with the smallest doc_id."""
    made = staged(with_fingerprints(docs), "fingerprints")
    first = _rooted(made).groupBy("root").agg(F.min(F.struct(F.col("least").isNull(), "least", "code")).alias("first"))
    rows = map_texts(docs.select(F.struct("*").alias("row"), "doc_id", "text"), ["row", "doc_id"], fingerprints, [T.StructField("code", T.LongType())])
    same = (rows["code"] == F.col("first.code")) & rows["doc_id"].eqNullSafe(F.col("first.least"))
    return rows.join(first, same, "left_semi").dropDuplicates(["code", "doc_id"]).select("row.*")
