"""Media that the same listeners hear.

Media with exactly the same listeners are compared with others only once, through the
one with the smallest id, so a listener who alone hears a large part of the catalogue
adds no pairs between all of it. The pairs of a listener who hears very many media are
counted in parts, spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Media of one listener that are paired with the listener's others in one part.
PART = 1024


def _groups(heard: DataFrame) -> DataFrame:
    """Media by their set of listeners: media_id, group_id (smallest medium with that set), listeners."""
    sets = heard.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("listeners"),
        # The set's fingerprint: two independent 64-bit sums beside its size.
        F.bit_xor(F.xxhash64("visitor")).alias("h1"), F.bit_xor(F.xxhash64(F.lit(1), F.reverse("visitor"))).alias("h2"),
    )
    same = ["listeners", "h1", "h2"]
    first = sets.groupBy(*same).agg(F.min("media_id").alias("group_id"))
    return sets.join(first, same).select("media_id", "group_id", "listeners")


def _common_listeners(heard: DataFrame, part: int) -> DataFrame:
    """Pairs a < b of groups with at least one common listener: a, b, common_listeners."""
    parts = heard.groupBy("visitor").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    sized = heard.join(parts.filter("parts > 1"), "visitor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = sized.select("visitor", F.pmod(F.xxhash64("group_id"), F.col("parts")).cast("int").alias("part"), F.col("group_id").alias("a"))
    right = sized.select("visitor", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("group_id").alias("b"))
    pairs = left.join(right, ["visitor", "part"]).filter("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_listeners"))


def _first(candidates: DataFrame, key: str, n: int, name: str = "pos") -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), "related_id")
    return candidates.withColumn(name, F.row_number().over(order)).filter(F.col(name) <= n)


def related_media(heard: DataFrame, n: int = 10, part: int = PART) -> DataFrame:
    """The ``n`` media most similar to each medium: media_id, rank_pos, related_id,
    common_listeners, similarity.

    ``heard`` has columns media_id and visitor; repeated rows count once, rows with a
    NULL in either not at all. Similarity is the share of common listeners among those
    of either medium; ties go to the smaller id. Media without a common listener are
    never related.
    """
    heard = heard.select("media_id", "visitor").dropna().distinct().checkpoint()
    groups = _groups(heard).checkpoint()
    sizes = groups.filter("media_id = group_id").select("group_id", "listeners")
    common = _common_listeners(heard.join(sizes, heard.media_id == sizes.group_id).select("visitor", "group_id"), part)
    rated = (
        common.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
        .withColumn("similarity", F.col("common_listeners") / (F.col("size_a") + F.col("size_b") - F.col("common_listeners")))
    )
    both = rated.select(F.explode(F.array(
        F.struct(F.col("a").alias("group_id"), F.col("b").alias("related_id"), "common_listeners", "similarity"),
        F.struct(F.col("b").alias("group_id"), F.col("a").alias("related_id"), "common_listeners", "similarity"),
    )).alias("p")).select("p.*")
    itself = sizes.select("group_id", F.col("group_id").alias("related_id"), F.col("listeners").alias("common_listeners"), F.lit(1.0).alias("similarity"))
    # Of each group only the first n + 1 media can be among anyone's n (one may be the medium itself).
    members = _first(groups.select("group_id", F.col("media_id").alias("related_id"), F.lit(1.0).alias("similarity")), "group_id", n + 1)
    nearest = _first(both.unionByName(itself), "group_id", n + 1).drop("pos")
    expanded = nearest.withColumnRenamed("related_id", "near").join(
        members.select(F.col("group_id").alias("near"), "related_id"), "near"
    )
    listed = _first(expanded, "group_id", n + 1).groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "related_id", "common_listeners", "similarity"))).alias("listed")
    )
    others = F.slice(F.filter("listed", lambda r: r["related_id"] != F.col("media_id")), 1, n)
    ranked = groups.join(listed, "group_id").select("media_id", F.posexplode(others).alias("at", "r"))
    return ranked.select("media_id", (F.col("at") + 1).alias("rank_pos"), "r.related_id", "r.common_listeners", "r.similarity")
