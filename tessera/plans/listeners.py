"""Stored logs that name listeners, and forgetting those who ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tessera.functions.clock import utc_date
from tessera.operators import requests
from tessera.plans import media, usage
from tessera.sources.schemas import SCHEMAS
from tessera.sources.store import VersionedStore


def store_logs(spark: SparkSession, data_dir: str, store_root: str) -> VersionedStore:
    """A store with the request log by request date and the viral download log."""
    store = VersionedStore(spark, store_root)
    if not store.has("requests"):
        log = media.ingest_request_log(spark, data_dir).checkpoint()
        viral = requests.viral_downloads(requests.route(log), usage.download_events(spark, data_dir))
        store.commit(
            replace_partitions={"requests": (log.hint("rebalance", "request_date"), "request_date")},
            replace={"viral_downloads": viral},
        )
    return store


def request_log(store: VersionedStore) -> DataFrame:
    """The stored request log with its date."""
    columns = SCHEMAS["media_requests"].fields
    return store.read("requests", schema=StructType([*columns, StructField("request_date", DateType())]))


def forget(store: VersionedStore, visitors: DataFrame) -> int:
    """Remove what identifies ``visitors`` (a ``visitor`` column) from both logs.

    Their requests stay with ids, times and routes, see ``requests.without_identity``;
    in the viral download log their email, visitor and address become NULL. Only the
    dates they visited on are rewritten, and both logs change in one version. Visitors
    that the log no longer names change nothing. Earlier versions stay in the store
    until its owner removes them. Returns the store's newest version.
    """
    log = request_log(store)
    asked = visitors.select("visitor").distinct()
    theirs = log.withColumn("visitor", requests.visitor()).join(asked, "visitor", "left_semi").select(
        "request_id", "request_date", F.lit(True).alias("_forgotten")
    ).checkpoint()
    dates = [r[0] for r in theirs.select("request_date").distinct().collect()]  # one a day
    if not dates:
        return store.latest()
    touched = log.filter(F.col("request_date").isin(dates)).join(theirs.drop("request_date"), "request_id", "left")
    cleared = requests.without_identity(touched, F.col("_forgotten").isNotNull()).drop("_forgotten")
    viral = store.read("viral_downloads")
    named = viral.join(theirs.drop("request_date"), "request_id", "left")
    identity = ("email", "visitor_id", "ip_number")
    return store.commit(
        replace_partitions={"requests": (cleared.hint("rebalance", "request_date"), "request_date")},
        replace={"viral_downloads": named.select([
            F.when(F.col("_forgotten").isNull(), F.col(c)).alias(c) if c in identity else F.col(c) for c in viral.columns
        ])},
    )
