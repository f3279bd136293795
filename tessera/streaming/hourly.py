"""Hourly play counts kept up to date from the usage event log read as a
stream.

The event log written by the event stream is itself read as a file stream.
Events are counted per (one-hour window of event_ts, mode) under a watermark,
in update mode: each micro-batch emits the windows whose counts changed,
however late their events came, and those rows replace the stored ones in a
new version of the counts table. A batch already recorded in the table's
version is skipped, so replays after a restart change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.streams import watermark_delay
from tessera.streaming import plays

# Events reach the log at most this long after later events of the same hour.
LATENESS = "5 hours"
EVENT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("mode", T.StringType()),
    T.StructField("event_tag", T.StringType()), T.StructField("event_ts", T.TimestampType()),
    T.StructField("elapsed_ms", T.LongType()), T.StructField("token_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
])
KEY = ["window_start", "mode"]


def _merge(store: VersionedStore, updates: DataFrame, batch_id: int) -> None:
    if store.meta().get("last_batch_id", -1) >= batch_id:
        return
    updates = updates.persist()
    try:
        if store.has("counts"):
            kept = store.read("counts").join(updates.select(*KEY), KEY, "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = updates
        store.commit(replace={"counts": merged}, meta={"last_batch_id": batch_id})
    finally:
        updates.unpersist()


def run_hourly_counts_stream(spark: SparkSession, events_folder: str, counts_root: str, checkpoint: str,
                             lateness: str = LATENESS):
    """Count events per hour and mode from the event log folder."""
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(events_folder)
    tag = F.col("event_tag")
    counts = (
        events.withWatermark("event_ts", watermark_delay(lateness))
        .groupBy(F.window("event_ts", "1 hour").alias("w"), "mode")
        .agg(
            F.count_if(tag.endswith("_start")).alias("starts"),
            F.count_if(tag.endswith("_complete") | tag.isin("sample_link", "viral_download")).alias("completes"),
            F.count_if(tag.endswith("_incomplete")).alias("incompletes"),
        )
        .select(F.col("w.start").alias("window_start"), "mode", "starts", "completes", "incompletes")
    )
    store = VersionedStore(spark, counts_root)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _merge(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_play_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts after streaming every signal into the event log and the
    event log into the counts table."""
    root = scratch_path(spark, "hourly-counts-stream")
    plays.run_event_stream(spark, data_dir, f"{root}/events", f"{root}/events-checkpoint").awaitTermination()
    run_hourly_counts_stream(spark, f"{root}/events", f"{root}/counts", f"{root}/counts-checkpoint").awaitTermination()
    return VersionedStore(spark, f"{root}/counts").read("counts")
