"""Ranked free-text search over code documents (BM25).

The index is two tables: postings (term, code_id, tf, dl) with each
document's length carried along so ranking needs no extra join, and one row
per document with its length. Corpus size and mean length are scalar
subqueries, computed once per query plan.

Scoring: for each distinct query term t found in a document,
``idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avg_dl))`` with
k1 = 1.2, b = 0.75 and ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``;
scores are rounded to 6 places and ties broken by code_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import STOP_WORDS, terms
from tessera.operators.topn import top_matches

K1, B = 1.2, 0.75


def analyze(docs: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """(code_id, pos, term): kept term occurrences, pos 1-based per document."""
    return docs.select("code_id", F.posexplode(terms(F.col("description"), stop_words)).alias("pos", "term")).select(
        "code_id", (F.col("pos") + 1).cast("int").alias("pos"), "term"
    )


def document_lengths(docs: DataFrame) -> DataFrame:
    """(code_id, dl): kept terms per document, 0 when it has none."""
    return docs.select("code_id", F.size(terms(F.col("description"))).cast("long").alias("dl"))


def postings(docs: DataFrame) -> DataFrame:
    """(term, code_id, tf, dl) for every term occurring in a document."""
    per_doc = docs.select("code_id", terms(F.col("description")).alias("t"))
    exploded = per_doc.select("code_id", F.size("t").cast("long").alias("dl"), F.explode("t").alias("term"))
    return exploded.groupBy("term", "code_id", "dl").agg(F.count(F.lit(1)).alias("tf")).select("term", "code_id", "dl", "tf")


def corpus_stats(post: DataFrame, docs: DataFrame) -> tuple:
    """(n_docs, avg_dl) as scalar subquery columns. N is a plain row count of
    the documents; the mean length is the postings' total tf over N, since
    documents without terms add nothing to the total. Neither re-analyzes text."""
    n_docs = docs.agg(F.count(F.lit(1)).cast("long")).scalar()
    total = post.agg(F.coalesce(F.sum("tf"), F.lit(0)).cast("double")).scalar()
    return n_docs, total / n_docs


def lengths_with_stats(lengths: DataFrame) -> DataFrame:
    stats = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avg"))
    return lengths.select(
        "code_id", "dl", stats.select("n").scalar().alias("n_docs"), stats.select("avg").scalar().cast("double").alias("avg_dl")
    )


def idf(df_col, n_docs) -> "F.Column":
    return F.log(F.lit(1.0) + (n_docs - df_col + F.lit(0.5)) / (df_col + F.lit(0.5)))


def term_frequencies(post: DataFrame, docs: DataFrame) -> DataFrame:
    """(term, df, idf) for every indexed term."""
    n_docs, _ = corpus_stats(post, docs)
    per_term = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return per_term.select("term", "df", idf(F.col("df"), n_docs).alias("idf"))


def query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, top_n, term) with each query's repeated terms once."""
    return queries.select("query_id", "top_n", F.explode(F.array_distinct(terms(F.col("query_text")))).alias("term"))


def term_weights(post: DataFrame, docs: DataFrame) -> DataFrame:
    """(term, code_id, dl, weight): each posting's BM25 contribution, which does
    not depend on the query, so searching is a sum of weights."""
    n_docs, avg_dl = corpus_stats(post, docs)
    per_term = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    tf = F.col("tf").cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / avg_dl)
    weight = idf(F.col("df"), n_docs) * tf * F.lit(K1 + 1) / (tf + norm)
    return post.join(per_term, "term").select("term", "code_id", "dl", weight.alias("weight"))


def rank(post: DataFrame, docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Best ``top_n`` matches per query: query_id, rank_pos, code_id, score.

    The weights are worked out once; searches then need no shuffle, and
    documents that cannot reach a query's n-th score are not scored.
    """
    asked = queries.select("query_id", "top_n", F.array_distinct(terms(F.col("query_text"))).alias("terms"))
    return top_matches(term_weights(post, docs), asked)


def search(hits: DataFrame, docs: DataFrame, codes: DataFrame, queries: DataFrame) -> DataFrame:
    """Ranked hits with document text and system, filtered by the query's
    system after the top_n cut."""
    q = queries.select("query_id", F.col("system_id").alias("wanted_system"))
    joined = (
        hits.join(q, "query_id")
        .join(codes.select("code_id", "system_id"), "code_id")
        .join(docs.select("code_id", "description"), "code_id")
    )
    kept = joined.filter(F.col("wanted_system").isNull() | (F.col("system_id") == F.col("wanted_system")))
    return kept.select("query_id", "rank_pos", "code_id", "description", "system_id", "score").orderBy(
        "query_id", F.desc("score"), "rank_pos"
    )


def click_quality(queries: DataFrame, choices: DataFrame, feedback: DataFrame, hits: DataFrame) -> DataFrame:
    """How often the top hit of a search is the code that the customer chose afterwards.

    A choice made before its search, or without a known search or feedback row, does not
    count; of several, the latest does. ``queries`` carry ``search_date``.
    """
    sent = feedback.select(F.col("id").alias("feedback_id"), F.col("code_id").alias("chosen"))
    linked = choices.join(queries.select("query_id", "searched_at"), "query_id").join(sent, "feedback_id")
    chosen = linked.filter(F.col("chosen_at") >= F.col("searched_at")).groupBy("query_id").agg(
        F.max_by("chosen", F.struct("chosen_at", "feedback_id")).alias("chosen")
    )
    top = hits.groupBy("query_id").agg(F.min_by("code_id", "rank_pos").alias("top"))
    joined = queries.select("query_id", "search_date").join(chosen, "query_id", "left").join(top, "query_id", "left")
    counted = joined.groupBy("search_date").agg(
        F.count(F.lit(1)).alias("searches"), F.count("chosen").alias("with_choice"),
        F.count_if(F.col("top") == F.col("chosen")).alias("top_hits"),
    )
    return counted.withColumn("top_hit_share", F.col("top_hits") / F.col("searches"))


def zero_hits(post: DataFrame, queries: DataFrame) -> DataFrame:
    """Queries that find nothing, their sorted distinct terms and the reason. Whether a
    query has a hit shows from its terms alone, so nothing is ranked."""
    found = query_terms(queries.filter(F.col("top_n") > 0)).join(post.select("term").distinct(), "term", "left_semi")
    missing = queries.join(found.select("query_id").distinct(), "query_id", "left_anti")
    t = F.array_sort(F.array_distinct(terms(F.col("query_text"))))
    return missing.select(
        "query_id", "query_text", t.alias("terms"),
        F.when(F.size(t) == 0, "no_terms").otherwise("no_match").alias("reason"),
    )


def changed_documents(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """code_id of the documents whose text differs between the two tables."""
    old = old_docs.select("code_id", F.col("description").alias("old_text"))
    return new_docs.join(old, "code_id", "full").filter(
        ~F.col("description").eqNullSafe(F.col("old_text"))
    ).select("code_id")


def top_terms(texts: DataFrame, text_col: str, k: int) -> DataFrame:
    """The ``k`` most frequent terms over a text column with their counts
    (exact counts; ties by term)."""
    counted = texts.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counted.orderBy(F.desc("est_count"), "term").limit(k)
