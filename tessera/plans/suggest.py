"""Code suggestion jobs over ``code_feedback``, ``code_docs``, ``goods_texts`` and ``tariff_codes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import goods, suggest
from tessera.sources.tables import load


def code_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive Bayes model learned from all feedback and documents."""
    examples = suggest.training_texts(
        load(spark, data_dir, "code_feedback"), load(spark, data_dir, "code_docs"), load(spark, data_dir, "tariff_codes")
    )
    return suggest.train(examples)


def run_train_model(spark: SparkSession, data_dir: str, store_root: str) -> int:
    """Commit the model, range-partitioned and sorted by term for lookups, as
    a new version of the model store."""
    from tessera.sources.store import VersionedStore

    model = code_suggestion_model(spark, data_dir).repartitionByRange("term").sortWithinPartitions("term")
    return VersionedStore(spark, store_root).commit(replace={"model": model})


def search_code_suggestions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every logged search text, the ``k`` codes the model suggests."""
    model = code_suggestion_model(spark, data_dir)
    texts = load(spark, data_dir, "code_searches").select(F.col("query_id").alias("text_id"), F.col("query_text").alias("text"))
    return suggest.suggest(model, texts, k).withColumnRenamed("text_id", "query_id")


def code_suggestion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes suggested for every fifth customer text by what the other texts teach, and where the right one stands."""
    texts, codes = load(spark, data_dir, "goods_texts"), load(spark, data_dir, "tariff_codes")
    held_out = F.col("text_id") % 5 == 0
    weights, stats = goods.learn(texts.filter(~held_out), codes)
    asked = texts.filter(held_out)
    return goods.measured(asked, goods.suggest_codes(asked, weights, stats))
