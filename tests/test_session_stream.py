"""Listener sessions from a stream: late rows, copies, stops, and sessions that are final."""

import datetime as dt

from tessera.operators import requests
from tessera.plans import media
from tessera.sources.store import VersionedStore
from tessera.streaming import sessions
from tests.test_streaming import land, same_rows

T0 = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
COLUMNS = "request_id long, session_id string, ts timestamp, url string, cookies map<string,string>, forwarded_for string, remote_addr string"


def batch(spark, rows):
    """Requests made up for the test: (id, visitor, minutes after T0)."""
    return spark.createDataFrame([(i, v, T0 + dt.timedelta(minutes=m), f"/x?s={v}", {}, None, "") for i, v, m in rows], COLUMNS)


def found(store):
    minutes = lambda t: round((t.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() / 60, 3)
    rows = sessions.stored_sessions(store).collect()
    return sorted((r.visitor[8:], minutes(r.session_start), minutes(r.session_end), r.requests, r.is_final) for r in rows)


def test_stream_equals_the_batch_result_after_a_stop(spark, sf001, tmp_out):
    src, landing = f"{sf001}/media_requests.parquet", f"{tmp_out}/in"
    args = (spark, landing, f"{tmp_out}/store", f"{tmp_out}/ckpt", "requests-*.parquet", 1)
    land(src, landing, "requests", 4, 0, 2)
    sessions.run_session_stream(*args).awaitTermination()
    store = VersionedStore(spark, f"{tmp_out}/store")
    early = {(r.visitor, r.session_start): r for r in sessions.stored_sessions(store).filter("is_final").collect()}
    land(src, landing, "requests", 4, 2, 4)
    sessions.run_session_stream(*args).awaitTermination()
    got = sessions.stored_sessions(store)
    assert same_rows(got, media.listener_sessions(spark, sf001))
    latest = media.unique_requests(spark, sf001).selectExpr("max(ts)").first()[0]
    bound = dt.timedelta(hours=7, minutes=30)
    rows = got.collect()
    assert {r.is_final for r in rows} == {True, False} and all(r.is_final == (latest - r.session_end > bound) for r in rows)
    assert early and all(early[r.visitor, r.session_start] == r for r in rows if (r.visitor, r.session_start) in early)


def test_late_rows_join_open_sessions_and_final_ones_stay(spark, tmp_out):
    store = VersionedStore(spark, f"{tmp_out}/store")
    assert found(store) == []
    sessions.fold_requests(store, batch(spark, [(1, "a", 0), (2, "a", 50), (3, "b", 0)]), 0)
    assert found(store) == [("a", 0, 0, 1, False), ("a", 50, 50, 1, False), ("b", 0, 0, 1, False)]
    # Exactly seven hours and a half after the end a session is still open; a late row joins two others.
    sessions.fold_requests(store, batch(spark, [(4, "a", 25), (5, "c", 450)]), 1)
    assert found(store) == [("a", 0, 50, 3, False), ("b", 0, 0, 1, False), ("c", 450, 450, 1, False)]
    sessions.fold_requests(store, batch(spark, [(6, "c", 450.1)]), 2)
    assert found(store) == [("a", 0, 50, 3, False), ("b", 0, 0, 1, True), ("c", 450, 450.1, 2, False)]
    before = store.latest()
    sessions.fold_requests(store, batch(spark, [(6, "c", 450.1)]), 2)  # replayed
    assert store.latest() == before


def test_merged_visits_do_not_depend_on_how_they_were_cut(spark):
    rows = batch(spark, [(i, "a", m) for i, m in enumerate([0, 29, 59, 61, 92, 130, 160, 190.01])])
    whole = requests.sessions(requests.route(rows))
    parts = [requests.visits(requests.route(rows.filter(f"request_id % 3 = {k}"))) for k in range(3)]
    merged = requests.merge_visits(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert same_rows(requests.with_session_times(merged), whole) and whole.count() == 4
