"""Suggest a tariff code for free text: multinomial naive Bayes learned from
the codes customers chose for their descriptions and from the code documents.

Training is three aggregates: term counts per (code, term), totals per code
and the vocabulary size. Only codes sharing a term with a text are candidates,
but common terms are shared by most codes, so pairs of text and code are never
written out. The codes are dealt into parts; each part meets the texts in a task
of its own, which keeps only the part's best codes for each text. The best codes of
all parts remain.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import terms

SMOOTHING = 1.0
# Model rows and texts that meet in one task (about 50 bytes each).
PART_MODEL_ROWS = 2_000_000
PART_TEXTS = 2_000_000
# Texts whose best codes a task remembers, as searches are often repeated.
REMEMBERED = 100_000


def training_texts(feedback: DataFrame, docs: DataFrame, codes: DataFrame) -> DataFrame:
    """(code_id, text) examples: customer descriptions and code documents of
    codes that exist in the tree."""
    # An inner join stays above the union, so both tables are dealt by code once.
    known = codes.select("code_id").distinct()
    examples = feedback.select("code_id", F.col("description").alias("text")).unionByName(
        docs.select("code_id", F.col("description").alias("text"))
    )
    return examples.filter(F.col("text").isNotNull()).join(known, "code_id")


def train(examples: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Model rows (code_id, term, term_count, log_prob, log_prior, unseen_log_prob)."""
    counts = examples.select("code_id", F.explode(terms(F.col("text"))).alias("term")).groupBy("code_id", "term").agg(
        F.count(F.lit(1)).alias("term_count")
    ).persist()
    # Text is analyzed once: per-code totals come from the term counts, and
    # example counts need no analysis.
    totals = counts.groupBy("code_id").agg(F.sum("term_count").cast("long").alias("total"))
    per_code = examples.groupBy("code_id").agg(F.count(F.lit(1)).alias("examples")).join(totals, "code_id", "left").select(
        "code_id", "examples", F.coalesce("total", F.lit(0)).alias("total")
    )
    vocabulary = counts.select("term").distinct().agg(F.count(F.lit(1))).scalar()
    all_examples = per_code.agg(F.sum("examples")).scalar()
    denominator = F.col("total") + F.lit(smoothing) * vocabulary
    stats = per_code.select(
        "code_id", "total",
        F.log(F.col("examples") / all_examples).alias("log_prior"),
        F.log(F.lit(smoothing) / denominator).alias("unseen_log_prob"),
        denominator.alias("_den"),
    )
    return counts.join(stats, "code_id").select(
        "code_id", "term", "term_count",
        F.log((F.col("term_count") + F.lit(smoothing)) / F.col("_den")).alias("log_prob"),
        "log_prior", "unseen_log_prob",
    )


class CodeGains:
    """Some codes' model rows (term, code_id, gain, log_prior, unseen_log_prob), arranged by term."""

    def __init__(self, model: pa.Table):
        column = lambda name: model.column(name).to_numpy()
        self.codes, first, at = np.unique(column("code_id"), return_index=True, return_inverse=True)
        self.prior, self.unseen = column("log_prior")[first], column("unseen_log_prob")[first]
        terms = model.column("term").combine_chunks().dictionary_encode()
        term = terms.indices.to_numpy()
        order = np.lexsort((at, term))
        self.at, self.gain = at[order], column("gain")[order]
        ends = np.cumsum(np.bincount(term, minlength=len(terms.dictionary))).tolist()
        self.spans = {t: slice(lo, hi) for t, lo, hi in zip(terms.dictionary.to_pylist(), [0, *ends], ends)}

    def best(self, terms: tuple[str, ...], n_terms: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` codes that share a term with a text, and their scores, ties to the smaller code."""
        gains = np.zeros(len(self.codes))
        for span in (self.spans[t] for t in terms if t in self.spans):
            gains[self.at[span]] += self.gain[span]  # a code is there once for each term
        found = np.flatnonzero(gains)
        scores = self.prior[found] + n_terms * self.unseen[found] + gains[found]
        if len(found) > k:
            high = scores >= np.partition(scores, -k)[-k]
            found, scores = found[high], scores[high]
        order = np.lexsort((found, -scores))[:k]
        return self.codes[found[order]], scores[order]


def suggest(model: DataFrame, texts: DataFrame, k: int = 1, part_rows: int = PART_MODEL_ROWS, part_texts: int = PART_TEXTS) -> DataFrame:
    """Best ``k`` codes per (text_id, text): text_id, rank_pos, code_id, score.
    Texts without a known term get no suggestion.

    Every code sharing a term with a text is a candidate. A part of the codes has
    about ``part_rows`` model rows, and meets about ``part_texts`` texts at a time.
    """
    spark = texts.sparkSession
    model = model.select(
        "term", "code_id", (F.col("log_prob") - F.col("unseen_log_prob")).alias("gain"), "log_prior", "unseen_log_prob"
    ).persist()
    code_parts = max(2 * spark.sparkContext.defaultParallelism, -(-model.count() // part_rows))
    text_parts = max(1, -(-texts.count() // part_texts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = lambda key, parts: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    asked = texts.select("text_id", terms(F.col("text")).alias("terms")).filter(F.size("terms") > 0).groupBy("text_id").agg(
        F.max(F.size("terms")).alias("n_terms"), F.flatten(F.collect_list("terms")).alias("terms")
    )
    asked = asked.withColumn("text_part", dealt("text_id", text_parts)).withColumn("code_part", every(code_parts))
    model = model.withColumn("code_part", dealt("code_id", code_parts)).withColumn("text_part", every(text_parts))

    def best(known: pa.Table, asked: pa.Table) -> pa.Table:
        ids, codes, scores = [asked.column("text_id").combine_chunks().slice(0, 0)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if known.num_rows and asked.num_rows:
            score = lru_cache(REMEMBERED)(CodeGains(known).best)
            for batch in asked.to_batches():
                hits = [score(tuple(t), n, k) for t, n in zip(batch.column("terms").to_pylist(), batch.column("n_terms").to_pylist())]
                ids.append(batch.column("text_id").take(pa.array(np.repeat(np.arange(len(hits)), [len(c) for c, _ in hits]))))
                codes += [c for c, _ in hits]
                scores += [s for _, s in hits]
        return pa.table({"text_id": pa.chunked_array(ids), "code_id": np.concatenate(codes), "score": np.concatenate(scores)})

    parts = ["code_part", "text_part"]
    kind = texts.schema["text_id"].dataType.simpleString()
    scored = model.groupBy(*parts).cogroup(asked.groupBy(*parts)).applyInArrow(best, f"text_id {kind}, code_id long, score double")
    w = Window.partitionBy("text_id").orderBy(F.desc("score"), "code_id")
    return scored.withColumn("rank_pos", F.row_number().over(w)).filter(F.col("rank_pos") <= k).select(
        "text_id", "rank_pos", "code_id", "score"
    )
