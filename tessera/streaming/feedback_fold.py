"""The feedback fold over a queue read as a stream.

Each micro-batch is folded under its own largest id: documents, archive and
queue are committed together as one store version that records the batch id,
and the search index is refreshed after the commit. A batch whose id is
already recorded (replayed after a restart) is not folded again, but an index
that a crash left behind is still brought up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import feedback as fold_jobs
from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.streams import read_stream


def fold_batch(store: VersionedStore, batch: DataFrame, batch_id: int) -> None:
    if store.meta().get("last_batch_id", -1) < batch_id:
        batch = batch.persist()
        try:
            fold_jobs.fold_once(store, queue=batch, extra_meta={"last_batch_id": batch_id})
        finally:
            batch.unpersist()
    fold_jobs.refresh_index(store)


def run_fold_stream(spark: SparkSession, queue_folder: str, store_root: str, checkpoint: str,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Start the fold over the queue files in ``queue_folder``; processes what
    is available, then stops."""
    store = VersionedStore(spark, store_root)
    stream = read_stream(spark, queue_folder, "code_feedback", file_glob, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: fold_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def feedback_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after streaming the whole queue through the fold."""
    root = scratch_path(spark, "feedback-fold-stream")
    store = fold_jobs.init_store(spark, data_dir, f"{root}/store", with_queue=False)
    run_fold_stream(spark, data_dir, store.root, f"{root}/checkpoint").awaitTermination()
    return store.read("documents")
