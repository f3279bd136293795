"""Placing rows on named shards through a lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.
Shards take turns, each claiming the first free slot of its order, until the table is
full. A row's key picks a slot in constant time, all shards get nearly equal parts, and
adding or removing a shard moves little besides the rows that must move.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` is a prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and no more than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime")
    start = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while owner[start[i]] >= 0:
                start[i] = (start[i] + step[i]) % slots
            owner[start[i]] = i
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): ``slots`` rows, whatever the size of the data."""
    return spark.createDataFrame([(i, shards[s]) for i, s in enumerate(fill_table(shards, slots))], "slot long, shard string")


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """(``key``, slot, shard) of every row.

    Equal keys share a shard, also NULL keys and repeated rows; other columns are not read.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    table = lookup_table(rows.sparkSession, shards, slots)
    return rows.select(F.col(key), slot.alias("slot")).join(F.broadcast(table), "slot").select(key, "slot", "shard")


def write_shards(rows: DataFrame, path: str, shards: list[str], key: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write all columns of ``rows`` to one new folder per shard below ``path``.

    The folder names a row's shard; a column ``shard`` of the rows' own is written as ``own_shard``.
    """
    rows = rows.withColumnRenamed("shard", "own_shard")
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    table = lookup_table(rows.sparkSession, shards).withColumnRenamed("slot", "_slot")
    placed = rows.join(F.broadcast(table), slot == F.col("_slot")).drop("_slot")
    placed.hint("rebalance", "shard").write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
