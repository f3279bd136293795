"""Usage jobs over ``play_signals``, ``chunk_log`` and ``download_tokens``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.clock import utc_date
from tessera.operators import delivery, related, requests, token_replay
from tessera.plans import media as media_jobs
from tessera.session import scratch_path
from tessera.sources.sinks import append_new_rows
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load


VIRAL_LOG = (
    "request_id long, media_id long, email string, visitor_id string, is_new boolean, ip_number long, completed_at timestamp"
)


def _pairs(spark, data_dir):
    return delivery.pair_signals(load(spark, data_dir, "play_signals"))


def usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback and download events together."""
    return delivery.events_from_pairs(_pairs(spark, data_dir))


def playback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end events of streamed plays."""
    return delivery.events_from_pairs(_pairs(spark, data_dir), downloads=False).select(
        "request_id", "mode", "event_tag", "event_ts", "elapsed_ms"
    )


def download_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and completion events of downloads."""
    return delivery.events_from_pairs(_pairs(spark, data_dir), playback=False).select(
        "request_id", "mode", "event_tag", "event_ts", "token_id"
    )


def usage_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage event log with event dates."""
    return delivery.with_event_date(usage_events(spark, data_dir))


def run_usage_event_log(spark: SparkSession, data_dir: str, log_path: str) -> None:
    """Append events to the log partitioned by event_date, skipping events
    already logged, so reruns and resumed runs add nothing twice."""
    append_new_rows(spark, usage_event_log(spark, data_dir), log_path, ["request_id", "event_tag"], "event_date")


def written_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage event log as the job writes it, by event date."""
    path = scratch_path(spark, "event-log")
    run_usage_event_log(spark, data_dir, path)
    like = usage_event_log(spark, data_dir)
    return spark.read.schema(like.schema).parquet(path).select(like.columns)


def viral_download_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of completed viral downloads: media, email, visitor and address."""
    root = scratch_path(spark, "viral-downloads")
    run_viral_download_log(spark, data_dir, root)
    return spark.read.schema(VIRAL_LOG).parquet(root).drop("completed_date")


def run_viral_download_log(spark: SparkSession, data_dir: str, log_path: str) -> None:
    """Append completed viral downloads to the log, skipping those it holds already."""
    routed = requests.route(media_jobs.unique_requests(spark, data_dir))
    log = requests.viral_downloads(routed, download_events(spark, data_dir))
    append_new_rows(spark, log.withColumn("completed_date", utc_date(F.col("completed_at"))), log_path, ["request_id"], "completed_date")


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted requests against delivery signals: what was never served, never ended or never admitted."""
    return delivery.reconcile(media_jobs.authorized_requests(spark, data_dir), load(spark, data_dir, "play_signals"))


def peak_concurrent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most simultaneous deliveries of each day, and when that number was first reached."""
    return delivery.daily_peaks(_pairs(spark, data_dir))


def redeem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens after charging completed downloads."""
    return delivery.redeem(load(spark, data_dir, "download_tokens"), download_events(spark, data_dir))


def run_redeem_tokens(spark: SparkSession, data_dir: str, store_root: str) -> int:
    """Commit the updated token table, and what was charged to each token, as a
    new version of the token store."""
    redeemed = redeem_tokens(spark, data_dir)
    tokens = redeemed.select("token_id", F.col("uses_after").alias("uses"), "max_uses")
    return VersionedStore(spark, store_root).commit(replace={"tokens": tokens, "redemptions": redeemed})


def committed_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the redemption job charged to each token."""
    root = scratch_path(spark, "tokens")
    run_redeem_tokens(spark, data_dir, root)
    return VersionedStore(spark, root).read("redemptions")


def replay_token_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every download request judged by its token's uses at that moment."""
    downloads = media_jobs.authorized_requests(spark, data_dir).filter(
        (F.col("route") == "download") & F.col("status").isin("ok", "bad_token")
    )
    done = download_events(spark, data_dir).filter(F.col("event_tag") == "download_complete")
    return token_replay.replay(downloads, done, load(spark, data_dir, "download_tokens"))


def payable_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payable and free radio plays per day and mode."""
    return delivery.payable_plays(playback_events(spark, data_dir))


def hourly_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started, finished and unpaid events per hour and mode."""
    return delivery.hourly_counts(usage_events(spark, data_dir))


def play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate play time distribution per mode."""
    return delivery.play_length_quantiles(playback_events(spark, data_dir))


def top_media_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten media with the most payable radio plays per day."""
    media_of_request = media_jobs.authorize_requests(spark, data_dir).select("request_id", "media_id")
    return delivery.top_media(playback_events(spark, data_dir), media_of_request)


def related_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten media whose listeners overlap most with each medium's own."""
    asked = media_jobs.authorized_requests(spark, data_dir).filter(F.col("media_id").isNotNull())
    finished = playback_events(spark, data_dir).filter(F.col("event_tag").endswith("_complete")).select("request_id")
    heard = asked.join(finished, "request_id", "left_semi").select("media_id", requests.visitor().alias("visitor"))
    return related.related_media(heard)


def audit_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged chunk against the paced rate."""
    return delivery.audit_rate(load(spark, data_dir, "chunk_log")).select(
        "request_id", "seq", "sent_bytes", "ahead_bits", "delay_ms"
    )


def delivery_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pacing per stream."""
    return delivery.delay_summary(delivery.audit_rate(load(spark, data_dir, "chunk_log")))


def daily_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day: requests, admissions, refusals, starts, payable and
    free plays, completed downloads."""
    authorized = media_jobs.authorized_requests(spark, data_dir)
    st = F.col("status")
    req = authorized.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_if(st == "ok").alias("admitted"),
        F.count_if((st != "ok") & (st != "no_route")).alias("refused"),
    )
    tag = F.col("event_tag")
    radio = F.col("mode").isin(*delivery.RADIO_MODES)
    ev = usage_events(spark, data_dir).groupBy(utc_date(F.col("event_ts")).alias("day")).agg(
        F.count_if(tag.endswith("_start")).alias("starts"),
        F.count_if(radio & tag.endswith("_complete")).alias("payable_plays"),
        F.count_if(radio & tag.endswith("_incomplete")).alias("free_plays"),
        F.count_if(tag.isin("download_complete", "viral_download")).alias("downloads_completed"),
    )
    counts = ["requests", "admitted", "refused", "starts", "payable_plays", "free_plays", "downloads_completed"]
    joined = req.join(ev, "day", "full").select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return joined.filter(" + ".join(counts) + " > 0")
