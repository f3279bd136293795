"""Media request jobs over ``media_requests``, ``media_grants``,
``download_tokens`` and ``media_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.clock import utc_date
from tessera.operators import media, requests
from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.unique_requests(load(spark, data_dir, "media_requests"))


def authorized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with route, status and grant fields (internal columns kept)."""
    routed = requests.route(unique_requests(spark, data_dir))
    return requests.authorize(routed, load(spark, data_dir, "media_grants"), load(spark, data_dir, "download_tokens"))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's route and the keys it carries."""
    return requests.route(unique_requests(spark, data_dir)).select(
        "request_id", "route", "cookie_name", "grant_key", "trid", "email"
    )


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's admission status and grant."""
    return authorized_requests(spark, data_dir).select(
        "request_id", "route", "status", "grant_key", "mode", "media_id", "token_id"
    )


def describe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content type, attachment name and length of admitted requests."""
    admitted = authorized_requests(spark, data_dir).filter(F.col("status") == "ok")
    described = requests.describe(admitted, media.file_facts(load(spark, data_dir, "media_files")))
    return described.select("request_id", "route", "mode", "media_id", "content_type", "attachment_name", "content_length")


def resolve_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor and client address of each request."""
    return requests.resolve_clients(unique_requests(spark, data_dir))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error log of refused requests."""
    return requests.refusal_log(authorized_requests(spark, data_dir))


def media_request_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted requests with their response description and request date."""
    return requests.admissions(authorized_requests(spark, data_dir), media.file_facts(load(spark, data_dir, "media_files")))


def run_request_admission(spark: SparkSession, data_dir: str, store_root: str) -> int:
    """Daily job: commit admitted responses and the error log, both
    partitioned by request date, as one new version of the admission store;
    rerunning a date replaces that date. Returns the version."""
    authorized = authorized_requests(spark, data_dir).checkpoint()
    files = media.file_facts(load(spark, data_dir, "media_files"))
    errors = requests.refusal_log(authorized).withColumn("request_date", utc_date(F.col("ts")))
    return VersionedStore(spark, store_root).commit(replace_partitions={
        "admitted": (requests.admissions(authorized, files).hint("rebalance", "request_date"), "request_date"),
        "errors": (errors.hint("rebalance", "request_date"), "request_date"),
    })


def committed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admitted requests that the daily job commits, beside its error log."""
    root = scratch_path(spark, "admission")
    run_request_admission(spark, data_dir, root)
    like = media_request_admission(spark, data_dir)
    return VersionedStore(spark, root).read("admitted", schema=like.schema).select(like.columns)


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with copies collapsed and the UTC request date added."""
    return unique_requests(spark, data_dir).withColumn("request_date", utc_date(F.col("ts")))


def run_ingest_request_log(spark: SparkSession, data_dir: str, log_path: str) -> None:
    """Append the de-duplicated request log partitioned by request_date,
    skipping requests already written, so a rerun or a resumed run adds no
    row twice."""
    from tessera.sources.sinks import append_new_rows

    append_new_rows(spark, ingest_request_log(spark, data_dir), log_path, ["request_id"], "request_date")


def written_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log as the ingest job writes it, by request date."""
    path = scratch_path(spark, "request-log")
    run_ingest_request_log(spark, data_dir, path)
    like = ingest_request_log(spark, data_dir)
    return spark.read.schema(like.schema).parquet(path).select(like.columns)


def rejections_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused requests and sessions per day and status."""
    return requests.refusals_by_day(authorized_requests(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with a visitor cookie and estimated distinct visitors per day."""
    return requests.daily_visitors(unique_requests(spark, data_dir))


def listener_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions split by more than 30 minutes of silence."""
    return requests.sessions(requests.route(unique_requests(spark, data_dir)))


def grant_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each grant is used, by whom and after expiry."""
    return requests.grant_usage(authorized_requests(spark, data_dir), load(spark, data_dir, "media_grants"))


def media_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded and actual sizes of media files."""
    return media.catalog(load(spark, data_dir, "media_files"))


def extract_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening previews of streamable grants."""
    return media.previews(load(spark, data_dir, "media_grants"), load(spark, data_dir, "media_files"))


def chunk_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media files cut into 65,536-byte chunks, ten to a batch."""
    return media.chunks(load(spark, data_dir, "media_files"))


def download_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks and read turns of every admitted download."""
    admitted = authorized_requests(spark, data_dir).filter(F.col("status") == "ok")
    return media.download_plan(admitted, media.file_sizes(load(spark, data_dir, "media_files")))
