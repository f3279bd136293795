"""Seeding, weekly folds, newly queued texts and the search index on one store."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import feedback as operators
from tessera.operators import search
from tessera.plans import feedback as jobs
from tessera.plans import taxonomy
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_weeks_on_a_seeded_store(spark, sf001, tmp_out):
    root = f"{tmp_out}/store"
    taxonomy.run_seed(spark, sf001, root)
    jobs.run_weekly_fold(spark, sf001, root)
    jobs.run_queue_texts(spark, sf001, root)
    store = VersionedStore(spark, root)
    second = store.read("queue")
    queued = store.latest()
    assert jobs.run_queue_texts(spark, sf001, root) == queued  # a rerun queues nothing twice
    last = jobs.run_weekly_fold(spark, sf001, root)
    assert jobs.run_weekly_fold(spark, sf001, root) == last and taxonomy.run_seed(spark, sf001, root) == last

    first = load(spark, sf001, "code_feedback")
    assert second.agg(F.min("id")).first()[0] == first.agg(F.max("id")).first()[0] + 1
    everything = first.unionByName(second)
    seeded = taxonomy.seed_code_descriptions(spark, sf001)
    assert same(store.read("documents"), operators.append_feedback(seeded, operators.concat_feedback(everything, 2**62)))
    archive, n = store.read("archive"), everything.count()
    assert same(archive.select(F.col("source_id").alias("id"), "code_id", "description"), everything)
    assert archive.agg(F.min("history_id"), F.max("history_id"), F.count_distinct("history_id")).first()[:] == (1, n, n)
    assert store.read("queue").count() == 0
    texts = load(spark, sf001, "goods_texts").count()
    assert second.count() + store.read("quarantine").count() == texts
    assert same(store.read("postings"), search.postings(store.read("documents")))
    assert same(store.read("doc_lengths"), search.document_lengths(store.read("documents")))


def test_failed_refresh_is_made_up_for(spark, sf001, tmp_out, monkeypatch):
    root, real = f"{tmp_out}/store", jobs.refresh_index

    def broken(store):
        raise RuntimeError("refresh fails")

    monkeypatch.setattr(jobs, "refresh_index", broken)
    with pytest.raises(RuntimeError):
        jobs.run_weekly_fold(spark, sf001, root)
    monkeypatch.setattr(jobs, "refresh_index", real)
    jobs.run_weekly_fold(spark, sf001, root)  # the queue is empty by now
    store = VersionedStore(spark, root)
    assert same(store.read("postings"), search.postings(store.read("documents")))


def test_stored_index_before_and_after_the_refresh(spark, sf001):
    got = jobs.search_stored_index(spark, sf001)
    searches, docs = load(spark, sf001, "code_searches"), load(spark, sf001, "code_docs")
    for phase, table in (("before_refresh", docs), ("after_refresh", jobs.append_feedback(spark, sf001))):
        want = search.rank(search.postings(table), table, searches)
        assert same(got.filter(F.col("phase") == phase).drop("phase", "score"), want.drop("score"))


def test_small_folds_write_little_and_equal_a_rebuild(spark, sf001, tmp_out):
    root = f"{tmp_out}/store"
    store = jobs.init_store(spark, sf001, root, with_queue=False)
    docs = store.read("documents").orderBy("code_id")
    codes = [r.code_id for r in docs.limit(13).collect()]
    written = lambda name: spark.read.parquet(f"{root}/v{store.latest():08d}/{name}").count()
    expected, queued = docs, []
    for week in range(3):
        # Feedback made up for the test; the last code has no document.
        rows = [(week * 100 + i, code, f"made up {week}") for i, code in enumerate([*codes[week : week + 10], -1])]
        queued += rows
        jobs.fold_once(store, queue=spark.createDataFrame(rows, "id long, code_id long, description string"))
        assert written("documents") == 10
        jobs.refresh_index(store, folders=3)
        if week < 2:
            indexed = {r.code_id for r in spark.read.parquet(f"{root}/v{store.latest():08d}/postings").collect()}
            assert indexed == set(codes[week : week + 10])
    assert len(store.manifest()["tables"]["documents"]) == 1  # written whole again after the third week
    pieces = operators.concat_feedback(spark.createDataFrame(queued, "id long, code_id long, description string"), 10**6)
    assert same(store.read("documents"), operators.append_feedback(expected, pieces))
    assert same(store.read("postings"), search.postings(store.read("documents")))
    assert same(store.read("doc_lengths"), search.document_lengths(store.read("documents")))
