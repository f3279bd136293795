import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.urls import replace_param
from tessera.operators import requests
from tessera.plans import listeners


def test_replace_param(spark):
    urls = {
        "/a?trid=4&email=ann%40x.org&z": "/a?trid=4&email=x&z",
        "/a?EMAIL=a=b?c&&email=&email": "/a?EMAIL=x&&email=&email",
        "/email=1?myemail=2&email=é": "/email=1?myemail=2&email=x",
        "/a&email=b": "/a&email=b",
        "": "",
        "/a?": "/a?",
    }
    df = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    got = {r.url: r.new for r in df.select("url", replace_param(F.col("url"), "email", "x").alias("new")).collect()}
    assert got == urls | {None: None}


def test_forgotten_listeners_leave_no_trace(spark, sf001, tmp_out):
    store = listeners.store_logs(spark, sf001, f"{tmp_out}/logs")
    before = {r.request_id: r for r in listeners.request_log(store).withColumn("visitor", requests.visitor()).collect()}
    viral = {r.request_id: r for r in store.read("viral_downloads").collect()}
    gone = {before[i].visitor for i in sorted(viral)[::3]}
    routes = requests.route(listeners.request_log(store)).select("request_id", "route").collect()
    asked = spark.createDataFrame([(v,) for v in gone] * 2, "visitor string")
    version = listeners.forget(store, asked)
    after = {r.request_id: r for r in listeners.request_log(store).collect()}
    assert after.keys() == before.keys()
    for i, old in before.items():
        new = after[i]
        assert (new.ts, new.request_date) == (old.ts, old.request_date)
        if old.visitor in gone:
            assert new.session_id == "" and new.forwarded_for is None and new.remote_addr is None
            assert new.cookies == {k: v for k, v in old.cookies.items() if k != "vradio"}
            assert "%40" not in new.url and "@" not in new.url
        else:
            assert tuple(new) == tuple(old)[:-1]
    left = {r.request_id: r for r in store.read("viral_downloads").collect()}
    assert left.keys() == viral.keys()
    for i, old in viral.items():
        named = (left[i].email, left[i].visitor_id, left[i].ip_number)
        assert named == (None, None, None) if before[i].visitor in gone else left[i] == old
    assert set(routes) == set(requests.route(listeners.request_log(store)).select("request_id", "route").collect())
    assert listeners.forget(store, asked) == version


def test_only_visited_dates_are_written_again(spark, tmp_out, sf001):
    store = listeners.store_logs(spark, sf001, f"{tmp_out}/logs")
    log = listeners.request_log(store)
    one = log.withColumn("visitor", requests.visitor()).groupBy("visitor").agg(F.collect_set("request_date").alias("dates"))
    row = one.filter(F.size("dates") == 1).first()
    listeners.forget(store, spark.createDataFrame([(row.visitor,)], "visitor string"))
    newest = store.manifest()["tables"]["requests"][-1]
    assert [dt.date.fromisoformat(v) for v in newest["values"]] == row.dates
