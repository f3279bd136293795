"""Usage events from delivery signals read as a stream.

Start events and download completions need one signal: signals are
de-duplicated on (request_id, kind) under a four-hour watermark and these
events are emitted as the signal arrives. Playback end events need the play's
start: starts and ends are paired with a stream-stream join on request_id
bounded to one hour of play, so join state is dropped once the watermark
passes, and pairs repeated by logged copies are dropped after the join.
Events are grouped by event_date and a few hash values of request_id before the
sink, so each micro-batch writes few files per day and no task gets a whole day. A start whose end never
comes yields its start event only. Events go to a Parquet file sink, whose
commit log makes the output exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import delivery
from tessera.session import scratch_path
from tessera.sources.streams import read_stream, watermark_delay

LATENESS = "4 hours"
LONGEST_PLAY = "1 hour"
TASKS_PER_DATE = 4


def stream_events(signals: DataFrame, downloads: bool = True, lateness: str = LATENESS,
                  longest_play: str = LONGEST_PLAY) -> DataFrame:
    """Usage events of a signal stream whose rows arrive at most ``lateness``
    behind the latest ts seen, for plays at most ``longest_play`` long. Signals
    that are neither a start nor an end say nothing about an event."""
    marked = signals.filter(F.col("kind").isin("start", "end")).withWatermark("ts", watermark_delay(lateness))
    is_start = F.col("kind") == "start"
    # Events that need one signal: one de-duplication over all signals.
    unique = marked.dropDuplicatesWithinWatermark(["request_id", "kind"])
    single = unique.select(
        "request_id", "mode",
        F.when(is_start, F.col("ts")).alias("start_ts"), F.when(is_start, F.col("token_id")).alias("start_token"),
        F.when(~is_start, F.col("ts")).alias("end_ts"), F.when(~is_start, F.col("token_id")).alias("end_token"),
        F.when(~is_start, F.col("outcome")).alias("outcome"),
    )
    single_events = delivery.events_from_pairs(single, playback=True, downloads=downloads)
    # Playback end events need the start: a join bounded by the longest play,
    # whose output copies (from logged copies) are dropped afterwards.
    s = marked.filter(is_start).select(F.col("request_id").alias("s_id"), F.col("mode").alias("s_mode"), F.col("ts").alias("s_ts"))
    e = marked.filter(~is_start).select(F.col("request_id").alias("e_id"), F.col("ts").alias("e_ts"), F.col("outcome").alias("e_outcome"))
    paired = s.join(
        e, F.expr(f"s_id = e_id AND e_ts >= s_ts AND e_ts <= s_ts + INTERVAL {longest_play}")
    ).select(
        F.col("s_id").alias("request_id"), F.col("s_mode").alias("mode"),
        # Recomputed so that only the end time carries the watermark.
        F.timestamp_micros(F.unix_micros("s_ts")).alias("start_ts"),
        F.lit(None).cast("long").alias("start_token"), F.col("e_ts").alias("end_ts"),
        F.lit(None).cast("long").alias("end_token"), F.col("e_outcome").alias("outcome"),
    ).dropDuplicatesWithinWatermark(["request_id"])
    end_events = delivery.events_from_pairs(paired, playback=True, downloads=False).filter(F.col("elapsed_ms").isNotNull())
    return delivery.with_event_date(single_events.unionByName(end_events))


def run_event_stream(spark: SparkSession, signals_folder: str, events_path: str, checkpoint: str,
                     downloads: bool = True, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     lateness: str = LATENESS, longest_play: str = LONGEST_PLAY):
    """Append usage events from the signal files in ``signals_folder`` to the
    event log at ``events_path``, partitioned by event_date."""
    signals = read_stream(spark, signals_folder, "play_signals", file_glob, max_files_per_trigger)
    return (
        stream_events(signals, downloads, lateness, longest_play)
        .repartition("event_date", F.pmod(F.xxhash64("request_id"), F.lit(TASKS_PER_DATE))).writeStream.format("parquet")
        .option("path", events_path).option("checkpointLocation", checkpoint)
        .partitionBy("event_date").outputMode("append")
        .trigger(availableNow=True).start()
    )


def _drain(spark, data_dir, downloads, name):
    root = scratch_path(spark, name)
    run_event_stream(spark, data_dir, f"{root}/events", f"{root}/checkpoint", downloads).awaitTermination()
    return spark.read.parquet(f"{root}/events")


def track_plays_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback events after streaming every signal."""
    return _drain(spark, data_dir, False, "track-plays-stream").select(
        "request_id", "mode", "event_tag", "event_ts", "elapsed_ms"
    )


def usage_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage event log after streaming every signal."""
    return _drain(spark, data_dir, True, "usage-events-stream").select(*delivery.EVENT_COLUMNS, "event_date")
