"""Mixing sources to target weights by repeating and selecting whole documents.

Each source gets a word budget. Whole passes over the source use up what they can; the
rest is a subset-sum problem over the source's counts of documents by exact length. It
takes the same share of every length first and fills the remaining gap by bounded
knapsack, so a source meets its budget to the word wherever its lengths allow it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.texts import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SEED = 20
#: Words that the exact search fills at the end; all before goes by shares and largest lengths.
GAP = 1 << 16
#: Parts into which documents of one source and length are dealt before they are ranked.
PARTS = 256


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> dict[str | None, float]:
    """Words wanted from each source; all sizes together are shared out.

    Sources in code point order, None last, have the weights in turn. No source gives
    more than ``most`` times its size; what it cannot give goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = float(sum(sizes.values())), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        for s in names:
            if s in full or (not full and s in open_):
                out[s] = float(most * sizes[s]) if full else weight[s] * level
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def fill_budget(lengths: dict[int, int], budget: int, gap: int = GAP) -> dict[int, int]:
    """How many documents of each length to take so that their words come closest to
    ``budget`` from below. ``lengths``: available documents by length."""
    total = sum(n * c for n, c in lengths.items())
    if budget >= total:
        return dict(lengths)
    took = {n: c * budget // total for n, c in lengths.items()}
    left = budget - sum(n * c for n, c in took.items())
    sizes = sorted((n for n in lengths if n > 0), reverse=True)
    for n in sizes:
        more = min(lengths[n] - took[n], max(0, left - gap) // n)
        took[n] += more
        left -= more * n
    reach, mask, steps = 1, (1 << (left + 1)) - 1, []
    for n in sizes:  # bit k of reach: k words can be made of the lengths so far
        spare, part = min(lengths[n] - took[n], left // n), 1
        while spare > 0 and not reach >> left & 1:
            part = min(part, spare)
            steps.append((reach, n, part))
            reach |= reach << n * part & mask
            spare, part = spare - part, 2 * part
    at = reach.bit_length() - 1
    for before, n, part in reversed(steps):
        if not before >> at & 1:
            took[n] += part
            at -= n * part
    return took


def _plan(counts: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source: whole passes, and how many documents to take once more."""
    lengths = dict(zip(counts["size"].tolist(), counts["n"].tolist()))
    size, budget = int(counts["source_size"].iloc[0]), round(float(counts["target"].iloc[0]))
    passes = budget // size if size else 0
    took = fill_budget(lengths, budget - passes * size) if size else {}
    return counts.assign(passes=passes, more=[took.get(n, 0) if n else 0 for n in counts["size"]])


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies) of every document.

    ``copies`` says how often the mix holds the document and ``taken`` how many words
    that gives. Selection follows a seeded hash of doc_id, so reruns agree. NULL sources
    are one source, NULL texts have no words, and repeated rows count each by itself.
    The driver holds one row per source; a task holds the length counts of one source.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # joins need a value for NULL
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PARTS))
    sized = staged(docs.select("doc_id", key.alias("key"), size.alias("size"), part.alias("part")), "sizes")
    counts = sized.groupBy("key", "size", "part").agg(F.count("*").alias("n"))
    lengths = counts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    sizes = {r["key"][1:] if r["key"] else None: r["words"] for r in lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    wanted = [("" if s is None else "=" + s, sizes[s], t) for s, t in targets(sizes, weights, most).items()]
    of_source = spark.createDataFrame(wanted, "key string, source_size long, target double")
    plan = lengths.join(of_source, "key").groupBy("key").applyInPandas(
        _plan, "key string, size long, n long, source_size long, target double, passes long, more long"
    )
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(plan.drop("n"), ["key", "size"])
        .withColumn("here", F.col("more") - F.col("before"))
    )
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))
    copies = F.col("passes") + (F.col("place") <= F.col("here")).cast("long")
    ranked = sized.withColumn("place", place).join(quota.drop("n"), ["key", "size", "part"])
    return ranked.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    Rows that share a doc_id cannot be told apart here: each is taken as often as the one taken most.
    """
    copies = mix(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(copies, F.col("row.doc_id").eqNullSafe(copies["doc_id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
