"""Tariff-code tree: roots, closure, inherited path descriptions, subtree
statistics and integrity findings.

The tree is an adjacency list (code_id, parent_id). The root marker is the
smallest non-NULL parent_id; roots are the codes whose parent equals it.

All jobs share one breadth-first walk down the parent links. It starts at
every code whose parent is NULL or not a code (chapters under the marker,
codes below a NULL parent, orphans) and joins one level of children per step,
so each code is reached exactly once, along its only chain of parents. Codes
the walk never reaches are exactly those on or below a cycle. Each level is
persisted and counted once; every few levels a reliable checkpoint cuts the
lineage. The number of steps is the tree's height.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

# Levels walked between reliable checkpoints of the frontier.
CHECKPOINT_EVERY = 8


class TreeCycleError(RuntimeError):
    """Parent links form a cycle, so closure and paths are undefined."""


def root_marker_value(codes: DataFrame) -> Column:
    """Scalar subquery: the smallest non-NULL parent_id."""
    return codes.agg(F.min("parent_id")).scalar()


def root_codes(codes: DataFrame) -> DataFrame:
    """Codes whose parent_id equals the root marker, all columns unchanged."""
    return codes.filter(F.col("parent_id") == root_marker_value(codes))


@dataclass
class TreeWalk:
    """Result of the walk down the tree.

    ``visited`` has one row per code reached: code_id, parent_id, description,
    is_taxable, system_id, chain (the parent values above the code, top
    first, starting with the top code's own parent value), level (1 for a
    root, NULL when no root lies above), path (inherited description, '' for
    roots, NULL when unreachable or below a NULL description) and source
    ('marker', 'null' or 'orphan': how the top code's parent looks).
    ``unvisited`` holds the codes on or below a cycle, except a root that is its own
    parent: the walk starts there too, and ``own_parents`` counts such roots.
    """

    visited: DataFrame
    unvisited: DataFrame
    unvisited_count: int
    marker: int | None
    own_parents: int = 0

    def require_acyclic(self) -> None:
        if self.own_parents:
            raise TreeCycleError(f"{self.own_parents} root codes are their own parent")
        if self.unvisited_count:
            raise TreeCycleError(f"{self.unvisited_count} codes lie on or below a cycle of parent links")

    @property
    def reachable(self) -> DataFrame:
        return self.visited.filter(F.col("level").isNotNull())


def walk_tree(codes: DataFrame, marker: int | None = None, include_root: bool = False) -> TreeWalk:
    """Walk the whole tree from its top codes, one level per join.

    ``marker`` overrides the root marker (default: the smallest parent_id).
    With ``include_root`` a root's path is its own description after one
    space instead of ''.
    """
    checkpoint_dir(codes.sparkSession)
    codes = codes.select("code_id", "parent_id", "description", "is_taxable", "system_id")
    stats = codes.agg(F.min("parent_id").alias("marker"), F.count(F.lit(1)).alias("n")).first()
    marker, n_codes = (stats["marker"] if marker is None else marker), stats["n"]
    root_path = F.concat(F.lit(" "), F.col("description")) if include_root else F.lit("")
    child_root_path = F.concat(F.lit(" "), F.col("c_description")) if include_root else F.lit("")
    marker_lit = F.lit(marker).cast("long")

    ids = codes.select(F.col("code_id").alias("known_id"))
    own_parent = (F.col("code_id") == F.col("parent_id")) & (F.col("parent_id") == marker_lit)
    tops = codes.join(ids, (codes.parent_id == ids.known_id) & ~F.coalesce(own_parent, F.lit(False)), "left_anti")
    is_root = F.col("parent_id") == marker_lit
    source = (
        F.when(F.col("parent_id").isNull(), "null").when(is_root, "marker").otherwise("orphan")
    )
    frontier = tops.select(
        "code_id", "parent_id", "description", "is_taxable", "system_id",
        F.array(F.col("parent_id")).alias("chain"),
        F.when(is_root, F.lit(1)).cast("int").alias("level"),
        F.when(is_root, root_path).alias("path"),
        source.alias("source"),
    ).persist()

    children = codes.filter(F.col("parent_id").isNotNull() & ~own_parent).select(
        F.col("code_id").alias("c_code_id"), F.col("parent_id").alias("c_parent_id"),
        F.col("description").alias("c_description"), F.col("is_taxable").alias("c_is_taxable"),
        F.col("system_id").alias("c_system_id"),
    )
    levels = [frontier]
    size = frontier.count()
    steps = 0
    while size > 0:
        steps += 1
        if steps > n_codes:
            raise TreeCycleError("walk did not end")
        child_is_root = F.col("c_parent_id") == marker_lit
        nxt = frontier.join(children, frontier.code_id == children.c_parent_id).select(
            F.col("c_code_id").alias("code_id"), F.col("c_parent_id").alias("parent_id"),
            F.col("c_description").alias("description"), F.col("c_is_taxable").alias("is_taxable"),
            F.col("c_system_id").alias("system_id"),
            F.concat(F.col("chain"), F.array(F.col("code_id"))).alias("chain"),
            F.when(child_is_root, F.lit(1)).when(F.col("level").isNotNull(), F.col("level") + 1).cast("int").alias("level"),
            F.when(child_is_root, child_root_path)
            .when(F.col("level").isNotNull(), F.concat(F.col("path"), F.lit(" "), F.col("c_description")))
            .alias("path"),
            "source",
        )
        frontier = nxt.checkpoint(eager=True) if steps % CHECKPOINT_EVERY == 0 else nxt.persist()
        size = frontier.count()
        if size:
            levels.append(frontier)

    visited = levels[0]
    for level in levels[1:]:
        visited = visited.unionByName(level)
    unvisited = codes.join(visited.select("code_id"), "code_id", "left_anti").persist()
    return TreeWalk(visited, unvisited, unvisited.count(), marker, codes.filter(own_parent).count())


def closure_from_walk(walk: TreeWalk) -> DataFrame:
    """(ancestor, descendant, depth) for every parent link above every code;
    depth 0 is the direct parent. Carries the descendant's is_taxable."""
    walk.require_acyclic()
    exploded = walk.visited.select(
        "code_id", "is_taxable", F.size("chain").alias("n"), F.posexplode("chain").alias("pos", "ancestor")
    )
    return exploded.select(
        "ancestor", F.col("code_id").alias("descendant"),
        (F.col("n") - 1 - F.col("pos")).cast("int").alias("depth"), "is_taxable",
    )


def code_closure(codes: DataFrame) -> DataFrame:
    return closure_from_walk(walk_tree(codes)).select("ancestor", "descendant", "depth")


def subtree_sizes(codes: DataFrame, walk: TreeWalk | None = None) -> DataFrame:
    """children, descendants, taxable_descendants and height of every code."""
    walk = walk or walk_tree(codes)
    closure = closure_from_walk(walk)
    below = closure.groupBy(F.col("ancestor").alias("code_id")).agg(
        F.count_if(F.col("depth") == 0).alias("children"),
        F.count(F.lit(1)).alias("descendants"),
        F.count_if(F.col("is_taxable")).alias("taxable_descendants"),
        (F.max("depth") + 1).cast("int").alias("height"),
    )
    return codes.select("code_id").join(below, "code_id", "left").select(
        "code_id",
        F.coalesce("children", F.lit(0)).cast("long").alias("children"),
        F.coalesce("descendants", F.lit(0)).cast("long").alias("descendants"),
        F.coalesce("taxable_descendants", F.lit(0)).cast("long").alias("taxable_descendants"),
        F.coalesce("height", F.lit(0)).cast("int").alias("height"),
    )


def path_descriptions(codes: DataFrame, walk: TreeWalk | None = None, include_root: bool = False) -> DataFrame:
    """Inherited description of every reachable code (roots give '', or their
    own text with ``include_root``)."""
    walk = walk or walk_tree(codes, include_root=include_root)
    walk.require_acyclic()
    return walk.reachable.select(
        "code_id", F.lit(walk.marker).cast("long").alias("root_parent_id"), "is_taxable",
        F.col("path").alias("description"),
    )


def branch_members(codes: DataFrame, walk: TreeWalk | None = None) -> DataFrame:
    """Every code below each root, with depth below the root and branch size."""
    walk = walk or walk_tree(codes)
    walk.require_acyclic()
    below = walk.reachable.filter(F.col("level") >= 2)
    root = F.element_at("chain", F.size("chain") - F.col("level") + 2)
    members = below.select(
        root.alias("root_code_id"), "code_id", (F.col("level") - 2).cast("int").alias("depth"), "is_taxable"
    )
    return members.join(members.groupBy("root_code_id").agg(F.count(F.lit(1)).alias("branch_size")), "root_code_id").select(
        *members.columns, "branch_size"
    )


def branch(codes: DataFrame, ancestors: DataFrame, walk: TreeWalk | None = None) -> DataFrame:
    """Every code below each of the given codes (a ``code_id`` column), with
    depth (0 for a direct child), its taxable flag and the branch size."""
    walk = walk or walk_tree(codes)
    below = closure_from_walk(walk).join(
        ancestors.select(F.col("code_id").alias("ancestor")).distinct(), "ancestor", "left_semi"
    )
    out = below.select(F.col("ancestor").alias("branch_code_id"), F.col("descendant").alias("code_id"), "depth", "is_taxable")
    return out.join(out.groupBy("branch_code_id").agg(F.count(F.lit(1)).alias("branch_size")), "branch_code_id").select(
        *out.columns, "branch_size"
    )


def tree_view(codes: DataFrame, walk: TreeWalk | None = None) -> DataFrame:
    """One row per reachable code for a tree browser."""
    walk = walk or walk_tree(codes)
    sizes = subtree_sizes(codes, walk).select("code_id", "children", "descendants")
    return walk.reachable.join(sizes, "code_id").select(
        "code_id", "parent_id", "level", "path", "description", "is_taxable", "system_id", "children", "descendants"
    )


def cycle_members(unvisited: DataFrame, count: int) -> DataFrame:
    """Codes lying on a cycle, among codes all on or below cycles.

    Pointer doubling: after k rounds each code points 2**k links up. Once
    2**k reaches the number of codes, every pointer lands on a cycle, and the
    pointers of a cycle's own codes cover it.
    """
    links = unvisited.select("code_id", F.col("parent_id").alias("ptr"))
    rounds = max(1, math.ceil(math.log2(max(count, 2))) + 1)
    for step in range(1, rounds + 1):
        hop = links.select(F.col("code_id").alias("via"), F.col("ptr").alias("next_ptr"))
        links = links.join(hop, links.ptr == hop.via).select("code_id", F.col("next_ptr").alias("ptr"))
        if step % CHECKPOINT_EVERY == 0:
            links = links.checkpoint(eager=True)
        else:
            links = links.persist()
            links.count()
    return links.select(F.col("ptr").alias("code_id")).distinct()


def integrity_report(codes: DataFrame, walk: TreeWalk | None = None) -> DataFrame:
    """Unreachable codes with the first problem met walking up from them."""
    walk = walk or walk_tree(codes)
    lost = walk.visited.filter(F.col("level").isNull())
    at_top = F.size("chain") == 1
    problem = (
        F.when(at_top & (F.col("source") == "null"), "null_parent")
        .when(at_top, "orphan")
        .when(F.col("source") == "null", "below_null_parent")
        .otherwise("below_orphan")
    )
    report = lost.select("code_id", "parent_id", problem.alias("problem"))
    if walk.unvisited_count:
        on_cycle = cycle_members(walk.unvisited, walk.unvisited_count).withColumn("on_cycle", F.lit(True))
        cyc = walk.unvisited.join(on_cycle, "code_id", "left").select(
            "code_id", "parent_id",
            F.when(F.col("on_cycle"), "cycle").otherwise("below_cycle").alias("problem"),
        )
        report = report.unionByName(cyc)
    return report


def docs_coverage(codes: DataFrame, docs: DataFrame, walk: TreeWalk | None = None) -> DataFrame:
    """Findings comparing documents with taxable reachable codes."""
    walk = walk or walk_tree(codes)
    reach = walk.reachable.select("code_id", F.lit(True).alias("reachable"))
    facts = codes.select("code_id", "is_taxable", F.lit(True).alias("known")).join(reach, "code_id", "left")
    have = docs.select("code_id", F.lit(True).alias("has_doc")).dropDuplicates(["code_id"])
    both = facts.join(have, "code_id", "full")
    status = (
        F.when(F.col("has_doc") & F.col("known").isNull(), "unknown_code")
        .when(F.col("has_doc") & ~F.col("is_taxable"), "not_taxable")
        .when(F.col("has_doc") & F.col("reachable").isNull(), "unreachable")
        .when(F.col("has_doc").isNull() & F.col("is_taxable") & F.col("reachable"), "missing_doc")
    )
    return both.select("code_id", status.alias("status")).filter(F.col("status").isNotNull())


def merge_descriptions(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """Upsert taxable reachable codes' paths into the documents.

    A present path (even NULL) replaces the document text; every other
    document stays as it was; nothing is deleted.
    """
    seeds = paths.filter(F.col("is_taxable")).select(
        "code_id", F.col("description").alias("seed_text"), F.lit(True).alias("seeded")
    )
    merged = docs.select("code_id", "description").join(seeds, "code_id", "full")
    return merged.select(
        "code_id", F.when(F.col("seeded"), F.col("seed_text")).otherwise(F.col("description")).alias("description")
    )
