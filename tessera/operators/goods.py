"""Suggest tariff codes for customers' own words, learned from texts with a confirmed code.

A naive Bayes classifier over runs of three letters, so that typing slips, plurals and joined
words cost a few runs and not the whole word. What is known about a code is its description,
a part of its parent's, and the texts confirmed for it; all of it is mixed with how often a run
occurs in general, so codes without any text can be suggested too. Counts are whole numbers,
which makes equal texts get equal suggestions wherever they are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import fold_accents

SUGGESTIONS = 3
#: Weight of a run in the code's description, in its parent's, and in all texts of a code together
#: (which share it as the root of their number).
OWN, PARENT, LEARNED = 1000, 300, 1000
#: Weight of how often a run occurs in general, and texts that every code is taken to have had.
GENERAL, PRIOR = 10_000, 0.3
#: Weights that the tasks hold at a time, some 12 bytes each; a larger model is scored in parts.
PART_WEIGHTS = 8_000_000


def letter_runs(text: Column) -> Column:
    """array<string>: every three letters in a row of each word, its ends marked by a space."""
    words = F.filter(F.split(F.lower(fold_accents(F.coalesce(text, F.lit("")))), r"[^\p{L}]+"), lambda w: w != "")
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.char_length(w)), lambda i: F.substring(F.concat(F.lit(" "), w, F.lit(" ")), i, F.lit(3)))
    return F.flatten(F.transform(words, runs))


def learn(texts: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``texts`` (code_id, description) and the code tree tell about each code.

    Returns (code_id, run, weight) and (code_id, base, prior). A text's score for a code is the
    prior, plus the weight of each of its runs, plus base for each run. Texts of codes that
    are not in the tree are left out; repeated texts count each time.
    """
    tree = codes.groupBy("code_id").agg(F.min(F.struct("parent_id", "description")).alias("c")).select("code_id", "c.*")
    known = texts.join(tree.select("code_id"), "code_id", "left_semi")
    examples = known.groupBy("code_id").agg(F.count(F.lit(1)).alias("examples"))
    runs = lambda df: df.select("code_id", F.explode(letter_runs(F.col("description"))).alias("run"))
    counted = lambda df: runs(df).groupBy("code_id", "run").agg(F.count(F.lit(1)).alias("n"))
    share = F.round(F.lit(LEARNED) / F.sqrt("examples")).cast("long")
    above = tree.select(F.col("code_id").alias("parent_id"), F.col("description").alias("above"))
    parents = tree.join(above, "parent_id").select("code_id", F.col("above").alias("description"))
    every = (
        counted(tree).withColumn("n", F.col("n") * OWN)
        .unionByName(counted(parents).withColumn("n", F.col("n") * PARENT))
        .unionByName(counted(known).join(examples, "code_id").select("code_id", "run", (F.col("n") * share).alias("n")))
    )
    counts = every.groupBy("code_id", "run").agg(F.sum("n").alias("n"))
    general = counts.groupBy("run").agg(F.sum("n").alias("of_run"))
    total = counts.agg(F.sum("n")).scalar()
    weights = counts.join(general, "run").select(
        "code_id", "run", F.log1p(F.col("n") * total / (F.col("of_run") * GENERAL)).alias("weight")
    )
    sizes = counts.groupBy("code_id").agg(F.sum("n").alias("size"))
    size = F.coalesce("size", F.lit(0))
    stats = tree.select("code_id").join(sizes, "code_id", "left").join(examples, "code_id", "left").select(
        "code_id", (-F.log1p(size / GENERAL)).alias("base"), F.log(F.coalesce("examples", F.lit(0)) + PRIOR).alias("prior")
    )
    return weights, stats


class Scorer:
    """The weights of some codes, arranged by run."""

    def __init__(self, weights: pa.Table, stats: pa.Table):
        order = np.argsort(stats.column("code_id").to_numpy())
        self.codes, self.base, self.prior = (stats.column(c).to_numpy()[order] for c in ("code_id", "base", "prior"))
        runs = weights.column("run").combine_chunks().dictionary_encode()
        place = np.lexsort((weights.column("code_id").to_numpy(), runs.indices.to_numpy()))
        self.at = np.searchsorted(self.codes, weights.column("code_id").to_numpy()[place]).astype(np.int32)
        self.weight = weights.column("weight").to_numpy()[place]
        ends = np.cumsum(np.bincount(runs.indices.to_numpy(), minlength=len(runs.dictionary)))
        self.spans = {run: (lo, hi) for run, lo, hi in zip(runs.dictionary.to_pylist(), [0, *ends[:-1].tolist()], ends.tolist())}

    def best(self, runs: list[str], count: int) -> tuple[list[int], list[float]]:
        """The best codes for a text and their scores, ties to the smaller code."""
        score = self.prior + len(runs) * self.base
        for run in runs:
            lo, hi = self.spans.get(run, (0, 0))
            score[self.at[lo:hi]] += self.weight[lo:hi]  # a code is there once for each run
        least = np.partition(score, -min(count, len(score)))[-min(count, len(score))]
        found = np.flatnonzero(score >= least)
        found = found[np.lexsort((self.codes[found], -score[found]))][:count]
        return self.codes[found].tolist(), score[found].tolist()


def _parts(spark: SparkSession, weights: DataFrame, stats: DataFrame, limit: int) -> Iterator[Scorer]:
    weights, stats = weights.checkpoint(), stats.checkpoint()
    parts = max(1, -(-weights.count() // limit))
    for k in range(parts):
        mine = F.pmod(F.xxhash64("code_id"), F.lit(parts)) == k
        held = stats.filter(mine).toArrow()
        if held.num_rows:
            yield Scorer(weights.filter(mine).toArrow(), held)


def suggest_codes(texts: DataFrame, weights: DataFrame, stats: DataFrame, count: int = SUGGESTIONS, part_weights: int = PART_WEIGHTS) -> DataFrame:
    """(text_id, suggestions): up to ``count`` codes for each text, the best first.

    Texts without a letter get the codes that most texts had. The model is as large as the code tree
    allows, not the texts; past ``part_weights`` its codes are scored in parts and the best of all kept.
    """
    spark = texts.sparkSession
    asked = texts.select("text_id", letter_runs(F.col("description")).alias("runs"))
    found = []
    for scorer in _parts(spark, weights, stats, part_weights):
        shared = spark.sparkContext.broadcast(scorer)

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = [shared.value.best(runs, count) for runs in batch.column("runs").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array([b[0] for b in best], pa.list_(pa.int64())), pa.array([b[1] for b in best], pa.list_(pa.float64()))], names=["text_id", "codes", "scores"])

        found.append(asked.mapInArrow(score, "text_id long, codes array<long>, scores array<double>"))
    if not found:
        return texts.select("text_id", F.array().cast("array<long>").alias("suggestions"))
    if len(found) == 1:
        return found[0].select("text_id", F.col("codes").alias("suggestions"))
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    each = every.select("text_id", F.explode(F.arrays_zip("codes", "scores")).alias("c")).select("text_id", F.struct((-F.col("c.scores")).alias("s"), F.col("c.codes").alias("code")).alias("c"))
    ranked = each.withColumn("place", F.row_number().over(Window.partitionBy("text_id").orderBy("c"))).filter(F.col("place") <= count)
    return ranked.groupBy("text_id").agg(F.transform(F.array_sort(F.collect_list("c")), lambda c: c["code"]).alias("suggestions"))


def measured(labelled: DataFrame, suggestions: DataFrame) -> DataFrame:
    """(text_id, code_id, suggestions, hit_rank). Reading the rows also reports, under the name
    ``suggestion_hits``, how many texts there were and how many had their code suggested."""
    place = F.nullif(F.array_position("suggestions", F.col("code_id")), F.lit(0)).cast("int").alias("hit_rank")
    rows = labelled.select("text_id", "code_id").join(suggestions, "text_id").select("text_id", "code_id", "suggestions", place)
    return rows.observe("suggestion_hits", F.count(F.lit(1)).alias("texts"), F.count("hit_rank").alias("hits"))
