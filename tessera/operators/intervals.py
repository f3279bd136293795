"""Branches of the code tree as intervals of numbers.

A walk through the tree that visits siblings by their ids enters and leaves every code
once. Numbering these steps gives each code an interval that holds exactly the intervals
of the codes below it. So a branch is a range, and totals over all branches are
differences of running sums: the work grows with the codes, not with the pairs of codes
above and below each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import number_rows
from tessera.operators.taxonomy import TreeWalk, walk_tree

#: Sorts after every code id, which are smaller.
AFTER_ALL = 2**63 - 1
#: Steps whose running sums one task works out.
STEPS = 1_000_000


def _steps(codes: DataFrame, walk: TreeWalk | None) -> DataFrame:
    """Two rows per code, numbered in the order of the walk: code_id, leaving, step."""
    walk = walk or walk_tree(codes)
    walk.require_acyclic()
    path = F.concat(F.col("chain"), F.array("code_id"))
    entered, left = (F.struct(at.alias("place"), F.lit(leaving).alias("leaving"))
                     for at, leaving in ((path, False), (F.concat(path, F.array(F.lit(AFTER_ALL))), True)))
    steps = walk.visited.select("code_id", F.explode(F.array(entered, left)).alias("s")).select("code_id", "s.*")
    return number_rows(steps, "place", 0, "step").drop("place")


def _bounds() -> list[Column]:
    return [F.min("step").alias("enter"), F.max("step").alias("leave")]


def code_intervals(codes: DataFrame, walk: TreeWalk | None = None) -> DataFrame:
    """The interval of every code and how many codes lie below it: code_id, enter, leave, descendants.

    Codes under a NULL or unknown parent have intervals too; a cycle fails the job.
    Written in the order of ``enter``, a branch is read without the rest of the table.
    """
    spans = _steps(codes, walk).groupBy("code_id").agg(*_bounds())
    return spans.withColumn("descendants", F.expr("(leave - enter) div 2"))


def branch_of(intervals: DataFrame, code_id: int) -> DataFrame:
    """The intervals of all codes below one code; none for an unknown code."""
    code = intervals.filter(F.col("code_id") == code_id).first()
    if code is None:
        return intervals.limit(0)
    return intervals.filter((F.col("enter") > code["enter"]) & (F.col("enter") < code["leave"]))


def branch_totals(codes: DataFrame, amounts: DataFrame, walk: TreeWalk | None = None, block: int = STEPS) -> DataFrame:
    """The intervals of all codes with ``own``, the code's sum of ``amounts`` (code_id,
    amount), and ``total``, that of the code and everything below it."""
    own = amounts.groupBy("code_id").agg(F.sum("amount").cast("long").alias("amount"))
    steps = _steps(codes, walk).join(own, "code_id", "left").select(
        "code_id", "leaving", "step", F.floor(F.col("step") / block).alias("block"),
        F.when(F.col("leaving"), 0).otherwise(F.coalesce("amount", F.lit(0))).alias("amount"),
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.groupBy("block").agg(F.sum("amount").alias("amount")).select(
        "block", F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("earlier")  # one row a block
    )
    within = Window.partitionBy("block").orderBy("step")
    running = steps.withColumn("sum", F.sum("amount").over(within)).join(F.broadcast(sums), "block")
    reached = F.col("earlier") + F.col("sum")
    return running.groupBy("code_id").agg(
        *_bounds(), F.sum("amount").alias("own"),
        F.sum(F.when(F.col("leaving"), reached).otherwise(F.col("amount") - reached)).alias("total"),
    )
