"""Jobs that write their results: reruns replace or skip, never duplicate."""

from pyspark.sql import functions as F

from tessera.plans import feedback, media, search, usage
from tessera.sources.store import VersionedStore


def test_request_admission_job_rerun_replaces(spark, sf001, tmp_out):
    root = f"{tmp_out}/admission"
    media.run_request_admission(spark, sf001, root)
    media.run_request_admission(spark, sf001, root)
    store = VersionedStore(spark, root)
    assert store.read("admitted").count() == media.media_request_admission(spark, sf001).count()
    assert store.read("errors").count() == media.rejected_requests(spark, sf001).count()


def test_event_log_and_request_log_skip_written_rows(spark, sf001, tmp_out):
    log = f"{tmp_out}/events"
    usage.run_usage_event_log(spark, sf001, log)
    usage.run_usage_event_log(spark, sf001, log)
    written = spark.read.parquet(log)
    assert written.count() == usage.usage_event_log(spark, sf001).count()
    requests_log = f"{tmp_out}/requests"
    media.run_ingest_request_log(spark, sf001, requests_log)
    media.run_ingest_request_log(spark, sf001, requests_log)
    assert spark.read.parquet(requests_log).count() == spark.read.parquet(f"{sf001}/media_requests.parquet").select("request_id").distinct().count()


def test_ingest_splits_every_row(spark, odd, tmp_out):
    root = f"{tmp_out}/ingest"
    feedback.run_ingest(spark, odd, root)
    total = spark.read.parquet(f"{odd}/code_feedback.parquet").count()
    store = VersionedStore(spark, root)
    kept, held = store.read("queue"), store.read("quarantine")
    assert kept.count() + held.count() == total
    assert held.filter(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in held.select("reason").distinct().collect()} <= {"null_code", "unknown_code", "too_long", "duplicate_id"}


def test_index_and_tokens_written(spark, sf001, tmp_out):
    search.run_build_index(spark, sf001, f"{tmp_out}/index")
    assert VersionedStore(spark, f"{tmp_out}/index").read("postings").count() == search.build_search_index(spark, sf001).count()
    usage.run_redeem_tokens(spark, sf001, f"{tmp_out}/tokens")
    tokens = VersionedStore(spark, f"{tmp_out}/tokens").read("tokens")
    before = spark.read.parquet(f"{sf001}/download_tokens.parquet")
    assert tokens.count() == before.count()
    added = tokens.agg(F.sum("uses")).first()[0] - before.agg(F.sum("uses")).first()[0]
    assert added == usage.redeem_tokens(spark, sf001).agg(F.sum("completions")).first()[0]


def test_logs_resume_after_a_first_write_that_was_stopped(spark, sf001, tmp_out):
    import os

    os.makedirs(f"{tmp_out}/log/_temporary")  # what a stopped write leaves
    media.run_ingest_request_log(spark, sf001, f"{tmp_out}/log")
    assert spark.read.parquet(f"{tmp_out}/log").count() == media.unique_requests(spark, sf001).count()


def test_viral_download_log_has_the_declared_columns(spark, sf001):
    assert usage.viral_download_log(spark, sf001).columns == ["request_id", "media_id", "email", "visitor_id", "is_new", "ip_number", "completed_at"]
