import pytest
from pyspark.sql import functions as F

from tessera.operators import feedback
from tessera.plans import feedback as jobs
from tessera.sources.store import VersionedStore
from tests.compare import assert_same, duck

QUEUE = "id long, code_id long, description string"
DOCS = "code_id long, description string"


def golden(spark):
    # Documents and queue rows made up for the test.
    docs = spark.createDataFrame([(3, " Bovine cows"), (4, " Bovine beef"), (6, None), (7, "")], DOCS)
    queue = spark.createDataFrame([(1, 3, "dairy"), (2, 4, "steak"), (3, 3, None), (4, 2, "ox"), (5, 7, "late")], QUEUE)
    return docs, queue


def test_fold_golden(spark):
    docs, queue = golden(spark)
    new_docs, archived, remaining = feedback.fold(docs, queue, 4, 0)
    assert {r.code_id: r.description for r in new_docs.collect()} == {
        3: " Bovine cows dairy", 4: " Bovine beef steak", 6: None, 7: ""}
    assert [r.history_id for r in archived.orderBy("history_id").collect()] == [1, 2, 3, 4]
    assert [r.id for r in remaining.collect()] == [5]


def test_all_scope_golden(spark):
    docs, queue = golden(spark)
    text = {r.code_id: r.feedback_text for r in feedback.concat_all_scope(queue, 4).collect()}
    assert set(text) == {2, 3, 4, 7} and set(text.values()) == {" dairy steak ox"}
    escaped = spark.createDataFrame([(1, 1, "a&b<c>"), (2, 2, None)], QUEUE)
    assert {r.feedback_text for r in feedback.concat_all_scope(escaped, 2).collect()} == {" a&amp;b&lt;c&gt;"}


def test_two_stage_concat_equals_one_stage(spark, sf001):
    queue = spark.read.parquet(f"{sf001}/code_feedback.parquet")
    wide = {r.code_id: (r.feedback_text, r.pieces) for r in feedback.concat_feedback(queue, 10**9).collect()}
    narrow = {r.code_id: (r.feedback_text, r.pieces) for r in feedback.concat_feedback(queue, 10**9, id_range=7).collect()}
    assert wide == narrow


def test_kth_smallest_narrowing(spark):
    df = spark.range(0, 50_000).select((F.col("id") * 7 + 3).alias("id"))
    from tessera.operators.ordering import kth_smallest

    for k in (1, 2, 25_000, 49_999, 50_000):
        assert kth_smallest(df, "id", k, accuracy=100) == (k - 1) * 7 + 3


def test_number_rows_is_gapless(spark):
    from tessera.operators.ordering import number_rows

    df = spark.range(0, 10_000).select((F.col("id") * 3).alias("k"))
    out = number_rows(df, "k", 41, "n", rows_per_partition=1_000).orderBy("k").collect()
    assert [r.n for r in out] == list(range(42, 10_042))
    assert all(r.k == (r.n - 42) * 3 for r in out)


def test_batch_and_purge_partition_the_queue(spark, sf001):
    batch = jobs.pending_feedback_batch(spark, sf001)
    rest = jobs.purge_feedback(spark, sf001)
    queue = spark.read.parquet(f"{sf001}/code_feedback.parquet")
    assert batch.unionByName(rest).exceptAll(queue).count() == 0
    assert batch.count() + rest.count() == queue.count()


def test_weekly_fold_job(spark, sf001, tmp_out):
    root = f"{tmp_out}/store"
    final = jobs.run_weekly_fold(spark, sf001, root)
    store = VersionedStore(spark, root)
    assert final == store.latest() == 3
    queue_rows = spark.read.parquet(f"{sf001}/code_feedback.parquet").count()
    assert store.read("queue").count() == 0
    archive = store.read("archive")
    assert archive.count() == queue_rows
    assert archive.agg(F.min("history_id"), F.max("history_id")).first()[:] == (1, queue_rows)
    expected = jobs.weekly_feedback_fold(spark, sf001)
    assert store.read("documents").exceptAll(expected).count() == 0
    from tessera.operators import search

    rebuilt = search.postings(store.read("documents"))
    assert store.read("postings").exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(store.read("postings")).count() == 0
    # A second run finds an empty queue and changes nothing.
    assert jobs.run_weekly_fold(spark, sf001, root) == 3


def test_fold_failure_commits_nothing(spark, sf001, tmp_out):
    root = f"{tmp_out}/store"
    store = jobs.init_store(spark, sf001, root)
    broken = spark.createDataFrame([(1, 1, "x")], QUEUE).withColumn("id", F.expr("raise_error('boom')").cast("long"))
    with pytest.raises(Exception):
        jobs.fold_once(store, queue=broken, cutoff=1)
    assert store.latest() == 1


def test_weekly_fold_retries_once(spark, sf001, tmp_out, monkeypatch):
    real = jobs.fold_once
    calls = []

    def flaky(store, *args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("first attempt fails")
        return real(store, *args, **kwargs)

    monkeypatch.setattr(jobs, "fold_once", flaky)
    root = f"{tmp_out}/store"
    final = jobs.run_weekly_fold(spark, sf001, root)
    store = VersionedStore(spark, root)
    assert len(calls) == 2 and final == store.latest() == 3
    assert store.meta(final)["indexed"] == 2 and store.read("queue").count() == 0


def test_weekly_fold_gives_up_after_the_retry(spark, sf001, tmp_out, monkeypatch):
    def broken(store, *args, **kwargs):
        raise RuntimeError("always fails")

    monkeypatch.setattr(jobs, "fold_once", broken)
    root = f"{tmp_out}/store"
    with pytest.raises(RuntimeError):
        jobs.run_weekly_fold(spark, sf001, root)
    store = VersionedStore(spark, root)
    assert store.latest() == 1 and not store.meta().get("indexed")
