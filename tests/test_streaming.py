import os
import time

import pyarrow.parquet as pq

from tessera.plans import feedback, media, usage
from tessera.sources.store import VersionedStore
from tessera.streaming import admission, feedback_fold, plays


def land(src, folder, name, parts, start=0, stop=None):
    """Write slices of table ``src`` as separate files, in arrival order."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop if stop is not None else parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{folder}/{name}-{i}.parquet")
        time.sleep(0.05)


def same_rows(a, b):
    cols = b.columns
    return sorted(map(repr, a.select(*cols).collect())) == sorted(map(repr, b.collect()))


def test_usage_events_stream_resumes(spark, sf001, tmp_out):
    src = f"{sf001}/play_signals.parquet"
    landing, out, ckpt = f"{tmp_out}/in", f"{tmp_out}/events", f"{tmp_out}/ckpt"
    land(src, landing, "signals", 4, 0, 2)
    plays.run_event_stream(spark, landing, out, ckpt, file_glob="signals-*.parquet", max_files_per_trigger=1).awaitTermination()
    land(src, landing, "signals", 4, 2, 4)
    plays.run_event_stream(spark, landing, out, ckpt, file_glob="signals-*.parquet", max_files_per_trigger=1).awaitTermination()
    plays.run_event_stream(spark, landing, out, ckpt, file_glob="signals-*.parquet").awaitTermination()
    got = spark.read.parquet(out)
    assert same_rows(got, usage.usage_event_log(spark, sf001))
    assert got.groupBy("request_id", "event_tag").count().filter("count > 1").count() == 0


def test_admission_stream_resumes(spark, sf001, tmp_out):
    src = f"{sf001}/media_requests.parquet"
    landing = f"{tmp_out}/in"
    land(src, landing, "requests", 3, 0, 1)
    args = (spark, landing, sf001, f"{tmp_out}/store", f"{tmp_out}/ckpt")
    admission.run_admission_stream(*args, file_glob="requests-*.parquet", max_files_per_trigger=1).awaitTermination()
    land(src, landing, "requests", 3, 1, 3)
    admission.run_admission_stream(*args, file_glob="requests-*.parquet", max_files_per_trigger=1).awaitTermination()
    store = VersionedStore(spark, f"{tmp_out}/store")
    assert same_rows(store.read("admitted"), media.media_request_admission(spark, sf001))
    assert same_rows(store.read("errors").drop("request_date"), media.rejected_requests(spark, sf001))
    assert store.meta()["last_batch_id"] >= 2


def test_fold_stream_in_batches_and_replay(spark, sf001, tmp_out):
    src = f"{sf001}/code_feedback.parquet"
    landing = f"{tmp_out}/in"
    land(src, landing, "queue", 3)
    store = feedback.init_store(spark, sf001, f"{tmp_out}/store", with_queue=False)
    feedback_fold.run_fold_stream(spark, landing, store.root, f"{tmp_out}/ckpt", file_glob="queue-*.parquet",
                                  max_files_per_trigger=1).awaitTermination()
    assert store.meta()["last_batch_id"] == 2
    assert same_rows(store.read("documents"), feedback.weekly_feedback_fold(spark, sf001))
    total = pq.read_metadata(src).num_rows
    archive = store.read("archive")
    assert archive.count() == total and archive.selectExpr("max(history_id)").first()[0] == total
    assert archive.selectExpr("count(distinct source_id)").first()[0] == total
    before = store.latest()
    feedback_fold.fold_batch(store, spark.read.parquet(f"{landing}/queue-2.parquet"), 2)
    assert store.latest() == before


def test_hourly_counts_stream_equals_batch(spark, sf001, tmp_out):
    from tessera.streaming import hourly

    src = f"{sf001}/play_signals.parquet"
    landing, events = f"{tmp_out}/in", f"{tmp_out}/events"
    land(src, landing, "signals", 3, 0, 2)
    plays.run_event_stream(spark, landing, events, f"{tmp_out}/ev-ckpt", file_glob="signals-*.parquet").awaitTermination()
    hourly.run_hourly_counts_stream(spark, events, f"{tmp_out}/counts", f"{tmp_out}/c-ckpt").awaitTermination()
    land(src, landing, "signals", 3, 2, 3)
    plays.run_event_stream(spark, landing, events, f"{tmp_out}/ev-ckpt", file_glob="signals-*.parquet").awaitTermination()
    hourly.run_hourly_counts_stream(spark, events, f"{tmp_out}/counts", f"{tmp_out}/c-ckpt").awaitTermination()
    got = VersionedStore(spark, f"{tmp_out}/counts").read("counts")
    assert same_rows(got, usage.hourly_play_counts(spark, sf001))


def test_late_rows_and_copies_across_batches(spark, tmp_out):
    import datetime as dt

    # Delivery signals made up for the test, landing in three files.
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def at(minutes, seconds=0):
        return t0 + dt.timedelta(minutes=minutes, seconds=seconds)

    schema = "request_id long, mode string, kind string, ts timestamp, outcome string, token_id long"
    files = [
        [(1, "artist_radio", "start", at(0), None, None), (2, "lib", "start", at(10), None, None),
         (5, "download", "start", at(11), None, 7)],
        [(3, "artist_radio", "start", at(180), None, None), (1, "artist_radio", "end", at(40), "eof", None),
         (2, "lib", "start", at(10), None, None), (5, "download", "end", at(15), "eof", 7)],
        [(4, "sample_link", "start", at(240), None, None), (2, "lib", "end", at(20), "disconnect", None),
         (3, "artist_radio", "end", at(180, 20), "disconnect", None), (1, "artist_radio", "end", at(40), "eof", None)],
    ]
    import pyarrow as pa

    arrow_schema = pa.schema([("request_id", pa.int64()), ("mode", pa.string()), ("kind", pa.string()),
                              ("ts", pa.timestamp("us", tz="UTC")), ("outcome", pa.string()), ("token_id", pa.int64())])
    landing = f"{tmp_out}/in"
    os.makedirs(landing)
    for i, rows in enumerate(files):
        pq.write_table(pa.Table.from_pylist([dict(zip(arrow_schema.names, r)) for r in rows], schema=arrow_schema),
                       f"{landing}/signals-{i}.parquet")
        time.sleep(0.05)
    out = f"{tmp_out}/events"
    plays.run_event_stream(spark, landing, out, f"{tmp_out}/ckpt", file_glob="signals-*.parquet",
                           max_files_per_trigger=1).awaitTermination()
    from tessera.operators import delivery

    every = spark.read.schema(schema).parquet(*[f"{landing}/signals-{i}.parquet" for i in range(3)])
    batch = delivery.with_event_date(delivery.events_from_pairs(delivery.pair_signals(every)))
    got = spark.read.parquet(out)
    assert same_rows(got, batch)
    assert sorted((r.request_id, r.event_tag) for r in got.collect()) == [
        (1, "artist_radio_complete"), (1, "artist_radio_start"), (2, "lib_complete"), (2, "lib_start"),
        (3, "artist_radio_incomplete"), (3, "artist_radio_start"), (4, "sample_link"),
        (5, "download_complete"), (5, "download_start")]


def test_rows_exactly_at_the_lateness_bound_are_kept(spark, tmp_out):
    import datetime as dt

    import pyarrow as pa

    # Signals made up for the test: the third file's row is exactly four hours behind.
    t0 = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    landing = f"{tmp_out}/in"
    os.makedirs(landing)
    kinds = pa.schema([("request_id", pa.int64()), ("mode", pa.string()), ("kind", pa.string()),
                       ("ts", pa.timestamp("us", tz="UTC")), ("outcome", pa.string()), ("token_id", pa.int64())])
    for i, ts in enumerate([t0, t0, t0 - dt.timedelta(hours=4)]):
        row = {"request_id": i, "mode": "lib", "kind": "start", "ts": ts, "outcome": None, "token_id": None}
        pq.write_table(pa.Table.from_pylist([row], schema=kinds), f"{landing}/signals-{i}.parquet")
        time.sleep(0.05)
    plays.run_event_stream(spark, landing, f"{tmp_out}/events", f"{tmp_out}/ckpt", file_glob="signals-*.parquet",
                           max_files_per_trigger=1).awaitTermination()
    assert sorted(r.request_id for r in spark.read.parquet(f"{tmp_out}/events").collect()) == [0, 1, 2]


def test_signals_of_another_kind_make_no_event(spark, tmp_out):
    import datetime as dt

    # Signals made up for the test: a pause is neither a start nor an end.
    t0 = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, "people_radio", "start", t0, None, None), (1, "people_radio", "pause", t0 + dt.timedelta(minutes=5), "eof", None),
            (2, "download", "pause", t0, "eof", 7)]
    spark.createDataFrame(rows, "request_id long, mode string, kind string, ts timestamp, outcome string, token_id long").write.parquet(f"{tmp_out}/in")
    plays.run_event_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out", f"{tmp_out}/ckpt", file_glob="*.parquet").awaitTermination()
    assert [(r.request_id, r.event_tag) for r in spark.read.parquet(f"{tmp_out}/out").collect()] == [(1, "people_radio_start")]


def in_part_files(sf001, folder, *streamed):
    """A folder of tables in which the ``streamed`` ones are folders of part files."""
    os.makedirs(folder)
    for file in os.listdir(sf001):
        if file.removesuffix(".parquet") not in streamed:
            os.symlink(f"{sf001}/{file}", f"{folder}/{file}")
    for name in streamed:
        land(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet", "part", 3)
    return folder


def test_plays_stream_reads_a_table_of_part_files(spark, sf001, tmp_out):
    parts = in_part_files(sf001, f"{tmp_out}/tables", "play_signals")
    assert same_rows(plays.track_plays_stream(spark, parts), usage.playback_events(spark, sf001))


def test_events_stream_reads_a_table_of_part_files(spark, sf001, tmp_out):
    parts = in_part_files(sf001, f"{tmp_out}/tables", "play_signals")
    assert same_rows(plays.usage_events_stream(spark, parts), usage.usage_event_log(spark, sf001))


def test_hourly_stream_reads_a_table_of_part_files(spark, sf001, tmp_out):
    from tessera.streaming import hourly

    parts = in_part_files(sf001, f"{tmp_out}/tables", "play_signals")
    assert same_rows(hourly.hourly_play_counts_stream(spark, parts), usage.hourly_play_counts(spark, sf001))


def test_admission_stream_reads_a_table_of_part_files(spark, sf001, tmp_out):
    parts = in_part_files(sf001, f"{tmp_out}/tables", "media_requests")
    assert same_rows(admission.request_admission_stream(spark, parts), media.media_request_admission(spark, sf001))
