"""Feedback queue jobs over ``code_feedback``, ``code_docs`` and ``tariff_codes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import with_normalized_text
from tessera.operators import feedback, search
from tessera.operators import taxonomy as taxonomy_operators
from tessera.operators.ordering import number_rows
from tessera.plans import taxonomy
from tessera.session import scratch_path
from tessera.sources.schemas import SCHEMAS
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load

#: Folders that reading the documents may have to merge.
INDEX_FOLDERS = 8


def _queue(spark, data_dir):
    return load(spark, data_dir, "code_feedback")


def pending_feedback_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queued rows up to the median id, taken as one batch."""
    queue = _queue(spark, data_dir)
    return feedback.pending_batch(queue, feedback.median_cutoff(queue))


def concat_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's queued texts joined in arrival order."""
    queue = _queue(spark, data_dir)
    return feedback.concat_feedback(queue, feedback.last_id(queue))


def concat_feedback_all_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch's escaped text given to every queued code."""
    queue = _queue(spark, data_dir)
    return feedback.concat_all_scope(queue, feedback.last_id(queue))


def append_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table with every queued text appended."""
    queue = _queue(spark, data_dir)
    pieces = feedback.concat_feedback(queue, feedback.last_id(queue))
    return feedback.append_feedback(load(spark, data_dir, "code_docs"), pieces)


def archive_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median batch as archive rows numbered from 1."""
    queue = _queue(spark, data_dir)
    return feedback.archive_rows(feedback.pending_batch(queue, feedback.median_cutoff(queue)), 0)


def purge_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays queued after the median batch is consumed."""
    queue = _queue(spark, data_dir)
    return feedback.purge(queue, feedback.median_cutoff(queue))


def weekly_feedback_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed document table after the weekly job has folded all queued feedback."""
    root = scratch_path(spark, "weekly-fold")
    run_weekly_fold(spark, data_dir, root)
    return VersionedStore(spark, root).read("documents")


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored postings after the weekly job, which re-indexes only changed documents."""
    root = scratch_path(spark, "index-refresh")
    run_weekly_fold(spark, data_dir, root)
    return VersionedStore(spark, root).read("postings").select("term", "code_id", "tf")


def queue_new_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue after this week's fold and the arrival of new texts."""
    root = scratch_path(spark, "new-feedback")
    run_weekly_fold(spark, data_dir, root)
    run_queue_texts(spark, data_dir, root)
    return VersionedStore(spark, root).read("queue")


def recurring_feedback_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after seeding, a first fold, newly queued texts and a second fold."""
    root = scratch_path(spark, "recurring-fold")
    taxonomy.run_seed(spark, data_dir, root)
    run_weekly_fold(spark, data_dir, root)
    run_queue_texts(spark, data_dir, root)
    run_weekly_fold(spark, data_dir, root)
    return VersionedStore(spark, root).read("documents")


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search answered from the stored index, after the fold but
    before the index refresh, and again after it."""
    store = init_store(spark, data_dir, scratch_path(spark, "stored-index"))
    searches = load(spark, data_dir, "code_searches")
    fold_once(store)
    before = search.rank(store.read("postings"), store.read("doc_lengths"), searches)
    refresh_index(store)
    after = search.rank(store.read("postings"), store.read("doc_lengths"), searches)
    phases = [d.select(F.lit(p).alias("phase"), "*") for p, d in (("before_refresh", before), ("after_refresh", after))]
    return phases[0].unionByName(phases[1])


def feedback_volume_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-code volume, blank and distinct texts, and whether the code exists."""
    return feedback.volume_by_code(_queue(spark, data_dir), load(spark, data_dir, "tariff_codes"))


def repeated_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts submitted more than once per code, ignoring case and spacing."""
    return feedback.repeated_feedback(with_normalized_text(_queue(spark, data_dir), "description", "norm_text"))


def feedback_for_missing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose feedback will never reach a document."""
    return feedback.feedback_without_docs(_queue(spark, data_dir), load(spark, data_dir, "code_docs"))


def feedback_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued rows whose code is not in the code tree."""
    return feedback.queue_orphans(_queue(spark, data_dir), load(spark, data_dir, "tariff_codes"))


def feedback_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, NULL and length violations of the queue and documents."""
    return feedback.row_checks(_queue(spark, data_dir), load(spark, data_dir, "code_docs"))


def ingest_code_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue rows that meet its constraints."""
    checked = feedback.validate_queue(_queue(spark, data_dir), load(spark, data_dir, "tariff_codes"))
    return checked.filter(F.col("reason").isNull()).drop("reason")


def run_ingest(spark: SparkSession, data_dir: str, store_root: str) -> int:
    """Commit valid queue rows as the queue table and invalid ones, with their
    reason, as the quarantine, in one version of the store. Rows are checked
    once and split from one checkpoint, so both come from the same read."""
    checked = feedback.validate_queue(_queue(spark, data_dir), load(spark, data_dir, "tariff_codes")).checkpoint()
    return VersionedStore(spark, store_root).commit(replace={
        "queue": checked.filter(F.col("reason").isNull()).drop("reason"),
        "quarantine": checked.filter(F.col("reason").isNotNull()),
    })


def committed_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue table that the ingest job commits, beside its quarantine."""
    root = scratch_path(spark, "feedback-ingest")
    run_ingest(spark, data_dir, root)
    return VersionedStore(spark, root).read("queue")


def _empty_archive(spark):
    return spark.createDataFrame([], "history_id long, source_id long, code_id long, description string")


def init_store(spark: SparkSession, data_dir: str, store_root: str, with_queue: bool = True) -> VersionedStore:
    """Fill a document store that has no queue yet from the tables: documents
    (unless they were seeded before), queue (empty when the queue arrives as a
    stream), an empty archive and the search index."""
    store = VersionedStore(spark, store_root)
    if not store.has("queue"):
        seeded = store.has("documents")
        docs = store.read("documents") if seeded else load(spark, data_dir, "code_docs")
        queue = _queue(spark, data_dir) if with_queue else spark.createDataFrame([], SCHEMAS["code_feedback"])
        store.commit(
            replace={
                **({} if seeded else {"documents": docs}),
                "queue": queue,
                "archive": _empty_archive(spark),
                "postings": search.postings(docs),
                "doc_lengths": search.document_lengths(docs),
            },
            same={"indexed_documents": "documents"},
            meta={"last_archive_id": 0, "last_feedback_id": feedback.last_id(queue) or 0},
        )
    return store


def fold_once(store: VersionedStore, queue: DataFrame | None = None, cutoff: int | None = None,
              extra_meta: dict | None = None) -> int | None:
    """Fold ``queue`` (default: the store's queue) into the documents under one
    cutoff and commit documents, archive and queue together. Only documents with
    feedback are written. Returns the new version, or None when nothing is queued."""
    base = store.latest()
    queue = store.read("queue", base, SCHEMAS["code_feedback"]) if queue is None else queue
    cutoff = feedback.last_id(queue) if cutoff is None else cutoff
    if cutoff is None:
        return None
    last_archive = store.meta(base).get("last_archive_id", 0)
    fed = store.read("documents", base).join(feedback.pending_batch(queue, cutoff).select("code_id"), "code_id", "left_semi")
    new_docs, archived, remaining = feedback.fold(fed, queue, cutoff, last_archive)
    added = archived.count()
    return store.commit(
        replace={"queue": remaining},
        append={"archive": archived},
        update={"documents": (new_docs, None, "code_id")},
        meta={
            "last_archive_id": last_archive + added, "last_cutoff": cutoff,
            "last_feedback_id": max(cutoff, store.meta(base).get("last_feedback_id", 0)), **(extra_meta or {}),
        },
    )


def refresh_index(store: VersionedStore, folders: int = INDEX_FOLDERS) -> int:
    """Bring the search index up to date with the newest documents, re-indexing
    only those that changed since they were last indexed, however many folds ago
    that was. Does nothing when the index is up to date. Once the documents lie in
    more than ``folders`` folders, they and the index are written whole again.
    Returns the newest version."""
    newest = store.latest()
    tables = store.manifest(newest)["tables"]
    if tables["documents"] == tables["indexed_documents"]:
        return newest
    docs = store.read("documents", newest)
    changed = store.keys_changed("documents", "indexed_documents", newest)
    if changed is None:
        changed = search.changed_documents(store.read("indexed_documents", newest), docs)
    changed = changed.checkpoint()
    fresh = docs.join(changed, "code_id", "left_semi")
    version = store.commit(
        update={
            "postings": (search.postings(fresh), changed, "code_id"),
            "doc_lengths": (search.document_lengths(fresh), changed, "code_id"),
        },
        same={"indexed_documents": "documents"},
        meta={"indexed": newest},
    )
    if len(tables["documents"]) <= folders:
        return version
    return store.commit(
        replace={name: store.read(name, version) for name in ("documents", "postings", "doc_lengths")},
        same={"indexed_documents": "documents"},
    )


def queue_texts(store: VersionedStore, texts: DataFrame, codes: DataFrame) -> int:
    """Queue newly arrived texts (text_id, code_id, description) under ids that
    continue from the last one issued; texts that may not be queued go to the
    quarantine with a reason. Texts up to the last text_id taken are skipped, so a
    rerun queues nothing twice. Returns the newest version."""
    meta = store.meta()
    if "last_text_id" in meta:
        texts = texts.filter(F.col("text_id") > meta["last_text_id"])
    newest = texts.agg(F.max("text_id")).first()[0]
    if newest is None:
        return store.latest()
    checked = feedback.check_new_texts(texts, codes).checkpoint()
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    issued = meta["last_feedback_id"]
    return store.commit(
        append={
            "queue": number_rows(valid, "text_id", issued, "id").select("id", "code_id", "description"),
            "quarantine": checked.filter(F.col("reason").isNotNull()),
        },
        meta={"last_text_id": newest, "last_feedback_id": issued + valid.count()},
    )


def run_queue_texts(spark: SparkSession, data_dir: str, store_root: str) -> int:
    """Queue the new ``goods_texts`` in the document store."""
    store = init_store(spark, data_dir, store_root)
    return queue_texts(store, load(spark, data_dir, "goods_texts"), load(spark, data_dir, "tariff_codes"))


def run_weekly_fold(spark: SparkSession, data_dir: str, store_root: str, retries: int = 1) -> int:
    """The weekly job: fold everything queued (retried once on failure), then
    bring the search index up to date, also when an earlier run folded but
    failed to do so. Returns the store's newest version."""
    store = init_store(spark, data_dir, store_root)
    error = None
    for _ in range(retries + 1):
        try:
            fold_once(store)
            break
        except Exception as exc:  # a failed attempt leaves no committed version
            error = exc
    else:
        raise error
    return refresh_index(store)


def adopt_edition(store: VersionedStore, codes: DataFrame) -> int:
    """Take a new edition of the code tree into the stored documents, keeping the
    feedback folded into them.

    Taxable reachable codes get the new edition's inherited text, followed by all their
    archived feedback in the order it was queued; that also holds for codes that had no
    document when their feedback came. Other documents, archive and queue stay. Only
    documents whose text changes are written, as one version, so taking in the same
    edition again writes nothing; the search index follows. A cycle in the tree fails
    the job before anything is written. Returns the store's newest version.
    """
    paths = taxonomy_operators.path_descriptions(codes).filter("is_taxable").select("code_id", "description")
    base = store.latest()
    archive = store.read("archive", base).select(F.col("source_id").alias("id"), "code_id", "description")
    last = feedback.last_id(archive)
    new = paths if last is None else feedback.append_feedback(paths, feedback.concat_feedback(archive, last))
    old = store.read("documents", base).select("code_id", F.col("description").alias("old_text"), F.lit(True).alias("known"))
    changed = new.join(old, "code_id", "left").filter(
        F.col("known").isNull() | ~F.col("description").eqNullSafe(F.col("old_text"))
    ).select("code_id", "description").checkpoint()
    if not changed.isEmpty():
        store.commit(update={"documents": (changed, None, "code_id")})
    return refresh_index(store)
