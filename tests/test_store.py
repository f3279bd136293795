from tessera.sources.store import VersionedStore


def test_partitions_are_superseded_not_deleted(spark, tmp_out):
    # Rows made up for the test.
    store = VersionedStore(spark, f"{tmp_out}/store")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n long, part string")
    store.commit(replace_partitions={"t": (first, "part")})
    second = spark.createDataFrame([(20, "b"), (30, None), (40, "c")], "n long, part string")
    store.commit(replace_partitions={"t": (second, "part")})
    assert sorted(r.n for r in store.read("t").collect()) == [1, 20, 30, 40]
    assert sorted(r.n for r in store.read("t", version=1).collect()) == [1, 2, 3]
    assert store.versions() == [1, 2]


def test_append_and_replace_tables(spark, tmp_out):
    store = VersionedStore(spark, f"{tmp_out}/store")
    store.commit(replace={"docs": spark.createDataFrame([(1,)], "n long")}, append={"log": spark.createDataFrame([(1,)], "n long")},
                 meta={"a": 1})
    store.commit(replace={"docs": spark.createDataFrame([(2,)], "n long")}, append={"log": spark.createDataFrame([(2,)], "n long")},
                 meta={"b": 2})
    assert [r.n for r in store.read("docs").collect()] == [2]
    assert sorted(r.n for r in store.read("log").collect()) == [1, 2]
    assert store.meta() == {"a": 1, "b": 2}


def test_updates_take_over_their_keys(spark, tmp_out):
    # Rows made up for the test.
    store = VersionedStore(spark, f"{tmp_out}/store")
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v string")
    found = lambda version=None: sorted((r.k, r.v) for r in store.read("t", version).collect())
    store.commit(replace={"t": rows((1, "a"), (1, "b"), (2, "c"), (3, "d"))}, same={"seen": "t"})
    store.commit(update={"t": (rows((1, "e"), (4, "f")), None, "k")})
    assert found() == [(1, "e"), (2, "c"), (3, "d"), (4, "f")] and len(found(1)) == 4
    store.commit(update={"t": (rows((4, "g"), (4, "h")), rows((4, ""), (3, "")), "k")})  # key 3 has no rows any more
    assert found() == [(1, "e"), (2, "c"), (4, "g"), (4, "h")]
    assert sorted(r.k for r in store.keys_changed("t", "seen").collect()) == [1, 3, 4]
    store.commit(replace={"t": store.read("t")})
    assert found() == [(1, "e"), (2, "c"), (4, "g"), (4, "h")] and store.keys_changed("t", "seen") is None
