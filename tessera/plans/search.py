"""Search jobs over ``code_docs``, ``code_searches``, ``tariff_codes``,
``goods_texts`` and ``code_feedback``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.clock import utc_date
from tessera.operators import search, spelling
from tessera.operators.topn import top_matches
from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load

# Terms reported by the frequent-term job.
TOP_TERMS = 100


def _docs(spark, data_dir):
    return load(spark, data_dir, "code_docs")


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept term occurrence of every document."""
    return search.analyze(_docs(spark, data_dir))


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings: term, code_id, tf."""
    return search.postings(_docs(spark, data_dir)).select("term", "code_id", "tf")


def run_build_index(spark: SparkSession, data_dir: str, store_root: str) -> int:
    """Commit the postings, range-partitioned and sorted by term, and the
    document lengths as a new version of the search index store."""
    docs = _docs(spark, data_dir)
    post = search.postings(docs).repartitionByRange("term").sortWithinPartitions("term", "code_id")
    return VersionedStore(spark, store_root).commit(replace={"postings": post, "doc_lengths": search.document_lengths(docs)})


def committed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postings that the indexing job commits."""
    root = scratch_path(spark, "search-index")
    run_build_index(spark, data_dir, root)
    return VersionedStore(spark, root).read("postings").select("term", "code_id", "tf")


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms per document with corpus size and mean length."""
    return search.lengths_with_stats(search.document_lengths(_docs(spark, data_dir)))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and idf of every term."""
    docs = _docs(spark, data_dir)
    return search.term_frequencies(search.postings(docs), docs)


def _ranked(spark, data_dir):
    docs = _docs(spark, data_dir)
    return search.rank(search.postings(docs), docs, load(spark, data_dir, "code_searches"))


def freetext_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 top_n per logged search."""
    return _ranked(spark, data_dir)


def search_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked codes with document text and system, filtered by system."""
    return search.search(
        _ranked(spark, data_dir), _docs(spark, data_dir), load(spark, data_dir, "tariff_codes"),
        load(spark, data_dir, "code_searches"),
    )


def search_click_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: searches, those followed by a choice, and those whose top hit was the choice."""
    return search.click_quality(
        load(spark, data_dir, "code_searches").withColumn("search_date", utc_date(F.col("searched_at"))),
        load(spark, data_dir, "search_choices"), load(spark, data_dir, "code_feedback"), search_codes(spark, data_dir),
    )


def search_zero_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches without results and why."""
    return search.zero_hits(search.postings(_docs(spark, data_dir)), load(spark, data_dir, "code_searches"))


def approx_top_feedback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent terms of pending feedback."""
    queue = load(spark, data_dir, "code_feedback").filter(F.col("description").isNotNull())
    return search.top_terms(queue, "description", TOP_TERMS)


def unmatched_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of logged searches that no document contains, with the number of
    searches using each: candidates for synonyms or document fixes."""
    docs = _docs(spark, data_dir)
    indexed = search.postings(docs).select("term").distinct()
    used = search.query_terms(load(spark, data_dir, "code_searches")).select("query_id", "term")
    return used.join(indexed, "term", "left_anti").groupBy("term").agg(F.count_distinct("query_id").alias("searches"))


def search_despite_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and customers' texts with misspelled terms: the terms as meant, and the best code for them."""
    docs = _docs(spark, data_dir)
    post = search.postings(docs)
    texts = [
        load(spark, data_dir, table).select(F.struct(F.lit(source).alias("source"), F.col(key).alias("text_id")).alias("key"), F.col(text).alias("text"))
        for source, table, key, text in (("search", "code_searches", "query_id", "query_text"), ("goods", "goods_texts", "text_id", "description"))
    ]
    indexed = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    fixed = spelling.corrected_texts(texts[0].unionByName(texts[1]), indexed).checkpoint()
    # One number per text, whichever table it is from.
    number = (F.col("key.text_id") * 2 + F.when(F.col("key.source") == "goods", 1).otherwise(0)).alias("query_id")
    asked = fixed.select(number, F.lit(1).alias("top_n"), F.array_distinct("corrected").alias("terms"))
    best = top_matches(search.term_weights(post, docs), asked).select("query_id", F.col("code_id").alias("best_code_id"))
    return fixed.withColumn("query_id", number).join(best, "query_id", "left").select("key.source", "key.text_id", "terms", "corrected", "best_code_id")
