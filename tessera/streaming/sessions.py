"""Listener sessions kept up to date from the request log read as a stream.

Rows arrive at most ``lateness`` behind the latest time seen, so a session whose end lies
further back than that plus the longest silence within a session can never change again.
Such sessions are appended to the final ones, once. The others are the stream's state: each
micro-batch merges its requests into them. That state spans a few hours of requests however
long the stream runs. Both go into one commit with the batch id, so a batch replayed after a
stop adds nothing, and a batch cut short leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import requests
from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.streams import read_stream, watermark_delay

LATENESS_HOURS = 7
GAP_MINUTES = 30
SPANS = "visitor string, first_us long, last_us long, requests long, routes array<string>"


def fold_requests(store: VersionedStore, batch: DataFrame, batch_id: int, lateness_hours: int = LATENESS_HOURS,
                  gap_minutes: int = GAP_MINUTES) -> None:
    """Merge a batch of distinct requests into the open sessions of ``store`` and set final ones aside."""
    meta = store.meta()
    if meta.get("last_batch_id", -1) >= batch_id:
        return
    newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
    if newest is None:
        return
    latest = max(newest, meta.get("latest_us", newest))
    spans = requests.visits(requests.route(batch), gap_minutes)
    if store.has("open"):
        spans = spans.unionByName(store.read("open", schema=spans.schema))
    settled = F.col("last_us") < latest - (lateness_hours * 60 + gap_minutes) * 60_000_000
    merged = requests.merge_visits(spans, gap_minutes).persist()
    try:
        store.commit(
            append={"final": merged.filter(settled)}, replace={"open": merged.filter(~settled)},
            meta={"last_batch_id": batch_id, "latest_us": latest},
        )
    finally:
        merged.unpersist()


def run_session_stream(spark: SparkSession, requests_folder: str, store_root: str, checkpoint: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, lateness_hours: int = LATENESS_HOURS, gap_minutes: int = GAP_MINUTES):
    """Keep the sessions in the store at ``store_root`` up to date with the request files in ``requests_folder``."""
    store = VersionedStore(spark, store_root)
    stream = read_stream(spark, requests_folder, "media_requests", file_glob, max_files_per_trigger)
    unique = stream.withWatermark("ts", watermark_delay(f"{lateness_hours} hours")).dropDuplicatesWithinWatermark(["request_id"])
    return (
        unique.writeStream.foreachBatch(lambda batch, i: fold_requests(store, batch, i, lateness_hours, gap_minutes))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def stored_sessions(store: VersionedStore) -> DataFrame:
    """All sessions so far; those that are not final may still change."""
    tables = [(name, name == "final") for name in ("final", "open") if store.has(name)]
    if not tables:
        return requests.with_session_times(store.spark.createDataFrame([], SPANS)).withColumn("is_final", F.lit(False))
    parts = [requests.with_session_times(store.read(name)).withColumn("is_final", F.lit(final)) for name, final in tables]
    return parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0]


def listener_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final and open sessions after streaming the whole request log."""
    root = scratch_path(spark, "session-stream")
    run_session_stream(spark, data_dir, f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return stored_sessions(VersionedStore(spark, f"{root}/store"))
