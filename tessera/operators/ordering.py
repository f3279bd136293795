"""Order statistics without gathering a table in one place: exact k-th
smallest value and consecutive row numbers in a total order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, k: int, accuracy: int = 10_000):
    """Exact k-th smallest non-NULL value of ``col`` (1-based).

    Each round takes an approximate value at rank k and one on either side, counts
    the rows around them in one pass, and goes on with the part that holds rank k.
    The middle value itself is always settled, so the search ends, and every step
    is a distributed aggregate however many rows are equal.
    """
    v = F.col("v")
    left = df.select(F.col(col).alias("v")).filter(v.isNotNull())
    rank, slack = k, 2.0 / accuracy
    while True:
        n = left.count()
        if rank < 1 or rank > n:
            raise ValueError(f"rank {k} is outside the values")
        shares = [min(max(rank / n + d, 0.0), 1.0) for d in (-slack, 0.0, slack)]
        low, middle, high = left.agg(F.percentile_approx("v", shares, accuracy).alias("b")).first()["b"]
        seen = left.agg(
            F.count_if(v < low).alias("under_low"), F.count_if(v < middle).alias("under"),
            F.count_if(v <= middle).alias("up_to"), F.count_if(v <= high).alias("up_to_high"),
        ).first()
        if seen["under"] < rank <= seen["up_to"]:
            return middle
        if rank <= seen["under"]:
            left = left.filter(v < middle)
            if rank > seen["under_low"]:
                left, rank = left.filter(v >= low), rank - seen["under_low"]
        else:
            left, rank = left.filter(v > middle), rank - seen["up_to"]
            if rank + seen["up_to"] <= seen["up_to_high"]:
                left = left.filter(v <= high)


def number_rows(df: DataFrame, order_col: str, start_after: int, name: str, rows_per_partition: int = 2_000_000) -> DataFrame:
    """Add ``name`` numbering rows ``start_after + 1, start_after + 2, ...``
    without gaps, in ascending ``order_col`` (unique values expected).

    Rows are range-partitioned and sorted by ``order_col`` and checkpointed,
    so partitions and their order are fixed; the row counts per partition (one
    small row each) give every partition its offset, and each row's position
    inside its partition comes from ``monotonically_increasing_id``.
    """
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    laid_out = df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
    laid_out = laid_out.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    laid_out = laid_out.checkpoint(eager=True)
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a table whose size is fixed by ``parts``.
    offsets = counts.select(
        "_part",
        (F.lit(start_after) + F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = laid_out.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + position + 1).cast("long")).drop("_part", "_mid", "_offset")
