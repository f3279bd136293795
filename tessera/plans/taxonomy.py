"""Tariff-code tree jobs over ``tariff_codes`` and ``code_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import intervals, taxonomy
from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load


def root_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level codes: children of the smallest parent value."""
    return taxonomy.root_codes(load(spark, data_dir, "tariff_codes"))


def code_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """All (ancestor, descendant, depth) pairs; fails on a cycle."""
    return taxonomy.code_closure(load(spark, data_dir, "tariff_codes"))


def code_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children, descendants, taxable descendants and height of every code."""
    return taxonomy.subtree_sizes(load(spark, data_dir, "tariff_codes"))


def branch_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code under each root with its depth and the branch size."""
    return taxonomy.branch_members(load(spark, data_dir, "tariff_codes"))


def path_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inherited descriptions of reachable codes."""
    return taxonomy.path_descriptions(load(spark, data_dir, "tariff_codes"))


def code_tree_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-browser rows: level, path, parent, children and descendants."""
    return taxonomy.tree_view(load(spark, data_dir, "tariff_codes"))


def tree_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreachable codes and why: null parent, orphan, cycle or below one."""
    return taxonomy.integrity_report(load(spark, data_dir, "tariff_codes"))


def code_docs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unknown, not-taxable and unreachable documents."""
    return taxonomy.docs_coverage(load(spark, data_dir, "tariff_codes"), load(spark, data_dir, "code_docs"))


def seed_code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after seeding taxable reachable codes with their paths."""
    codes = load(spark, data_dir, "tariff_codes")
    return taxonomy.merge_descriptions(load(spark, data_dir, "code_docs"), taxonomy.path_descriptions(codes))


def run_seed(spark: SparkSession, data_dir: str, store_root: str) -> int:
    """Seed the document store once from the code tree; returns the version.

    The walk runs (and fails on a cycle) before anything is written, and the
    new table becomes visible only when its version is committed. A store that
    was seeded before stays as it is.
    """
    store = VersionedStore(spark, store_root)
    if store.meta().get("seeded"):
        return store.latest()
    docs = store.read("documents") if store.has("documents") else load(spark, data_dir, "code_docs")
    seeded = taxonomy.merge_descriptions(docs, taxonomy.path_descriptions(load(spark, data_dir, "tariff_codes")))
    return store.commit(replace={"documents": seeded}, meta={"seeded": True})


def committed_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table that the seeding job commits."""
    root = scratch_path(spark, "seed")
    run_seed(spark, data_dir, root)
    return VersionedStore(spark, root).read("documents")


def feedback_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued feedback per root branch: rows, codes with feedback and NULL
    texts, counting a root's own feedback and everything below it."""
    from pyspark.sql import functions as F

    codes = load(spark, data_dir, "tariff_codes")
    walk = taxonomy.walk_tree(codes)
    walk.require_acyclic()
    reach = walk.reachable
    root = F.when(F.col("level") == 1, F.col("code_id")).otherwise(
        F.element_at("chain", F.size("chain") - F.col("level") + 2)
    )
    branch_of = reach.select("code_id", root.alias("root_code_id"))
    per_code = load(spark, data_dir, "code_feedback").groupBy("code_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("description").isNull()).alias("null_texts")
    )
    return per_code.join(branch_of, "code_id").groupBy("root_code_id").agg(
        F.sum("rows").cast("long").alias("feedback_rows"),
        F.count(F.lit(1)).alias("codes_with_feedback"),
        F.sum("null_texts").cast("long").alias("null_texts"),
    )


def feedback_in_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued feedback of every code and of its whole branch, to see where the tree draws comments."""
    from pyspark.sql import functions as F

    queued = load(spark, data_dir, "code_feedback").select("code_id", F.lit(1).alias("amount"))
    totals = intervals.branch_totals(load(spark, data_dir, "tariff_codes"), queued)
    return totals.select(
        "code_id", F.expr("(leave - enter) div 2").alias("descendants"),
        F.col("own").alias("feedback_rows"), F.col("total").alias("branch_feedback_rows"),
    )
