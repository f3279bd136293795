"""The operators of this package applied to whole tables of a folder.

Each function takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_pairs, clustering, kneser_ney, language, minhash, mixing, negatives, neighbours, pseudonyms, quality, sharding, simhash, toxicity,
)
from tessera.llm.texts import remainder
from tessera.sources.tables import load

#: Texts whose toxicity score reaches this are called toxic.
TOXIC_FROM = 0.3
SHARDS = [f"shard-{i:03d}" for i in range(64)]
KEY_SETTING = "spark.tessera.pseudonymKey"
RANKS = "byte_bpe_multi_50k.tiktoken"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that ties pseudonyms to values, from the session's settings.

    Without one the session gets a random key, so nobody can undo its pseudonyms, but
    they link values within this session only.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def ranks(folder: str | None = None) -> bytes:
    """The rank file of the multilingual vocabulary in ``folder``, or in $TOKENIZER_DIR."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def _held_out(scored: DataFrame, held_out, *columns) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), *columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; a quarter of the labels is held out of learning."""
    docs, labels, held_out = load(spark, data_dir, "documents"), load(spark, data_dir, "labels"), remainder("doc_id", 4) == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return _held_out(toxicity.toxicity_scores(docs, model), held_out, "score", predicted, "n_clauses")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of every document; a quarter of the documents is held out of learning."""
    docs, held_out = load(spark, data_dir, "documents"), remainder("doc_id", 4) == 2
    return _held_out(language.languages(docs, language.fit(docs.where(~held_out))), held_out, "lang_pred", "score", "languages", "shares")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    docs = load(spark, data_dir, "documents")
    return quality.quality_scores(docs, quality.fit(docs, load(spark, data_dir, "labels")))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values."""
    return pseudonyms.pseudonymise(load(spark, data_dir, "documents"), pseudonym_key(spark))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.place(load(spark, data_dir, "documents"), SHARDS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    table = ranks()
    encoded = byte_pairs.encode_texts(load(spark, data_dir, "documents").select("doc_id", "text"), table)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(F.col("ids"), table), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix with weighted sources takes."""
    return mixing.mix(load(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all others."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of them is held out of learning."""
    docs, held_out = load(spark, data_dir, "documents"), remainder("doc_id", 10) == 0
    scored = kneser_ney.lm_scores(docs, kneser_ney.fit(docs.where(~held_out)))
    return _held_out(scored, held_out, *[f.name for f in kneser_ney.FIELDS])


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Each seventh row counts under the next
    label, so that some near vectors carry another label, as in data labelled with mistakes."""
    vectors = load(spark, data_dir, "embeddings")
    moved = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return negatives.hard_negatives(moved, moved.where("vec_id % 50 = 0"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance, and the sums that tell how tight the clusters are."""
    return clustering.clusters(load(spark, data_dir, "embeddings"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return minhash.near_duplicates(load(spark, data_dir, "documents"))
