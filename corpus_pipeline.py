"""Prepares documents for training: filter, de-duplicate, pseudonymise, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_pairs, mixing, pseudonyms, quality, simhash
from tessera.llm.queries import pseudonym_key, ranks
from tessera.llm.texts import staged
from tessera.sources.tables import load


def reject_bad_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.fit(docs, load(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal values."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return byte_pairs.encode_texts(docs, ranks())


STAGES = [
    ("quality rules", reject_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("pseudonyms", hide_personal_data),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; what a stage returns is written before the next one reads it."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
