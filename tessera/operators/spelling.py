"""Misspelled terms read as the nearest indexed term.

Two words within two edits become equal when at most two characters are deleted from each. So
every term is filed under what is left of it after such deletions, and only terms that share an
entry are compared. Deleting within the first characters is enough, which keeps the number of
entries small however long a term is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import terms

#: Characters in which deletions are tried.
PREFIX = 10
#: Terms from this length on may be misspelled, with one edit, and from the second with two.
SHORTEST, TWO_EDITS = 4, 8


def allowed_edits(term: Column) -> Column:
    return F.when(F.char_length(term) >= TWO_EDITS, 2).otherwise(1)


def deletions(term: Column, edits: int) -> Column:
    """The first characters of ``term`` and what is left of them after up to ``edits`` deletions."""
    start = F.substring(term, 1, PREFIX)

    def shorter(word: Column) -> Column:
        cut = lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))
        return F.when(F.char_length(word) > 0, F.transform(F.sequence(F.lit(1), F.char_length(word)), cut)).otherwise(F.array().cast("array<string>"))

    left, every = F.array(start), [F.array(start)]
    for _ in range(edits):
        left = F.array_distinct(F.flatten(F.transform(left, shorter)))
        every.append(left)
    return F.array_distinct(F.flatten(F.array(*every)))


def distance(a: str, b: str, limit: int) -> int:
    """Insertions, deletions, replacements and swaps of neighbours that turn ``a`` into ``b``, no
    part being edited twice; more than ``limit`` counts as ``limit`` + 1."""
    far = limit + 1
    if abs(len(a) - len(b)) > limit:
        return far
    before, row = {}, {j: j for j in range(limit + 1)}
    for i in range(1, len(a) + 1):
        older, before, row = before, row, {}
        for j in range(max(0, i - limit), min(len(b), i + limit) + 1):
            best = before.get(j, far) + 1
            if j:
                best = min(best, row.get(j - 1, far) + 1, before.get(j - 1, far) + (a[i - 1] != b[j - 1]))
                if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                    best = min(best, older.get(j - 2, far) + 1)
            row[j] = best
        if min(row.values()) > limit:
            return far
    return min(row.get(len(b), far), far)


def corrections(asked: DataFrame, indexed: DataFrame) -> DataFrame:
    """(term, correction, edits) of the terms in ``asked`` that are misspelled.

    ``indexed`` has term and df. A term is misspelled if it is not indexed, has four or more
    characters and no digit, and an indexed term is within one edit, or two from eight characters
    on. The nearest one corrects it; ties go to the term in more documents, then to the smaller.
    """
    wrong = asked.select("term").distinct().join(indexed.select("term"), "term", "left_anti").filter(
        (F.char_length("term") >= SHORTEST) & ~F.col("term").rlike(r"\p{Nd}")
    )
    # With as many deletions on both sides as the longer terms allow; shorter ones need fewer.
    entries = lambda df, edits: df.withColumn("entry", F.explode(deletions(F.col("term"), edits)))
    short = F.char_length("term") < TWO_EDITS
    pairs = []
    for part, edits in ((wrong.filter(short), 1), (wrong.filter(~short), 2)):
        near = F.char_length("term").between(SHORTEST - 1, TWO_EDITS) if edits == 1 else F.char_length("term") >= TWO_EDITS - 2
        known = entries(indexed.filter(near), edits).select("entry", F.col("term").alias("correction"), "df")
        close = F.abs(F.char_length("term") - F.char_length("correction")) <= edits
        pairs.append(entries(part, edits).join(known, "entry").filter(close).select("term", "correction", "df").distinct())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            limits = [2 if len(t) >= TWO_EDITS else 1 for t in batch["term"]]
            batch["edits"] = [distance(a, b, limit) for a, b, limit in zip(batch["term"], batch["correction"], limits)]
            yield batch[batch["edits"] <= limits]

    compared = pairs[0].unionByName(pairs[1]).mapInPandas(compare, "term string, correction string, df long, edits int")
    best = compared.groupBy("term").agg(F.min(F.struct("edits", (-F.col("df")).alias("rare"), "correction")).alias("best"))
    return best.select("term", "best.correction", "best.edits")


def corrected_texts(texts: DataFrame, indexed: DataFrame) -> DataFrame:
    """(key, terms, corrected) of the texts (key, text) in which a term is misspelled."""
    split = texts.select("key", terms(F.col("text")).alias("terms"))
    each = split.select("key", F.posexplode("terms").alias("pos", "term"))
    fixed = each.join(corrections(each, indexed), "term")
    # Only the corrected places travel, not all words of all texts.
    places = fixed.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("pos", "correction"))).alias("places"))
    put = F.transform("terms", lambda t, i: F.coalesce(F.try_element_at("places", i), t))
    return split.join(places, "key").select("key", "terms", put.alias("corrected"))
