"""Helpers shared by the text operators: batches of texts as arrays, and tables
staged in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import scratch_path

CHUNK_BYTES = 1 << 21


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so that
    later jobs neither recompute it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about two megabytes of text, which
    bounds the arrays made from it; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    which = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(which, prepend=-1))
    for lo, hi in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(lo, hi - lo)


def slice_texts(part: pa.RecordBatch, text: str = "text") -> list[str]:
    return [t or "" for t in part.column(text).to_pylist()]


def map_texts(docs: DataFrame, keys: list[str], compute: Callable[[list[str]], list], fields: list[T.StructField]) -> DataFrame:
    """The ``keys`` of every row with the columns that ``compute`` makes of its
    whole ``text`` (NULL is the empty text). Other columns are not read."""
    schema = T.StructType([docs.schema[k] for k in keys] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                made = [pa.array(c) for c in compute(slice_texts(part))]
                yield pa.RecordBatch.from_arrays([part.column(k) for k in keys] + made, names=schema.names)

    return docs.select(*keys, "text").mapInArrow(run, schema)


def keep_texts(docs: DataFrame, verdict: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text gets a true verdict."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(np.asarray(verdict(slice_texts(part)), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts in one array, and where each text starts and ends."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair, 0 where it is empty. Every sum is rounded
    by its own values alone, whatever stands beside them."""
    ends = np.maximum(ends, starts)
    if values.dtype.kind != "f":
        total = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
        np.cumsum(values, axis=0, out=total[1:])
        return total[ends] - total[starts]
    if not len(starts):
        return np.zeros((0, *values.shape[1:]))
    padded = np.concatenate([values.astype(float), np.zeros((1, *values.shape[1:]))])
    out = np.add.reduceat(padded, np.column_stack([starts, ends]).ravel(), axis=0)[::2]
    out[starts == ends] = 0
    return out


def inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which of the first ``size`` positions start three characters of one text."""
    out = np.ones(size, bool)
    for back in (1, 2):
        last = bounds[1:] - back
        out[last[(last >= 0) & (last < size)]] = False
    return out


def trigram_buckets(codes: np.ndarray, bits: int) -> np.ndarray:
    """Hash of the three characters starting at each position, in ``bits`` bits."""
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    mixed += codes[1:-1]
    mixed *= np.uint32(0x85EBCA77)
    mixed ^= mixed >> np.uint32(13)
    mixed += codes[2:]
    mixed *= np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - bits)


def remainder(column: str, modulus: int):
    """crc32 of the value written as text, modulo ``modulus``: a fixed split of rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def chosen_rows(labels: DataFrame, column: str, bound: int) -> DataFrame:
    """(doc_id, ``column``) of at most ``bound`` labelled rows, taken by a hash of the
    id, so the choice is random, repeatable and small enough to broadcast."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    one_each = known.groupBy("doc_id").agg(F.max(column).alias(column))
    return one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
