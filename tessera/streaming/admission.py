"""Request admission over the request log read as a stream.

Copies of a request are dropped with ``dropDuplicatesWithinWatermark`` on
request_id under a seven-hour watermark (rows arrive at most that late), so
state stays bounded. Grants, tokens and file lengths are static tables joined
to every micro-batch. Each batch appends its admitted and error rows to the
admission store in one commit that records the batch id; a batch replayed
after a restart finds its id recorded and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.clock import utc_date
from tessera.operators import media, requests
from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.streams import read_stream, watermark_delay
from tessera.sources.tables import load

LATENESS = "7 hours"


def run_admission_stream(spark: SparkSession, requests_folder: str, data_dir: str, store_root: str,
                         checkpoint: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None, lateness: str = LATENESS):
    """Admit the request files landing in ``requests_folder`` against the
    grants, tokens and files in ``data_dir``; rows arrive at most
    ``lateness`` behind the latest ts seen."""
    grants = load(spark, data_dir, "media_grants")
    tokens = load(spark, data_dir, "download_tokens")
    files = media.file_facts(load(spark, data_dir, "media_files"))
    stream = read_stream(spark, requests_folder, "media_requests", file_glob, max_files_per_trigger)
    unique = stream.withWatermark("ts", watermark_delay(lateness)).dropDuplicatesWithinWatermark(["request_id"])
    authorized = requests.authorize(requests.route(unique), grants, tokens)

    store = VersionedStore(spark, store_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        if store.meta().get("last_batch_id", -1) >= batch_id:
            return
        batch = batch.persist()
        try:
            errors = requests.refusal_log(batch).withColumn("request_date", utc_date(F.col("ts")))
            store.commit(
                append={
                    "admitted": requests.admissions(batch, files).hint("rebalance", "request_date"),
                    "errors": errors.hint("rebalance", "request_date"),
                },
                meta={"last_batch_id": batch_id},
            )
        finally:
            batch.unpersist()

    return (
        authorized.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def request_admission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted requests after streaming the whole request log."""
    root = scratch_path(spark, "admission-stream")
    run_admission_stream(spark, data_dir, data_dir, f"{root}/store", f"{root}/checkpoint").awaitTermination()
    out = VersionedStore(spark, f"{root}/store").read("admitted")
    return out.select("request_id", "request_date", "route", "mode", "media_id", "token_id",
                      "content_type", "attachment_name", "content_length")
