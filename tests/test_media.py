import datetime as dt
import struct
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from tessera.operators import delivery, requests
from tessera.plans import media as jobs
from tessera.plans import usage
from tessera.sources.tables import load
from tests.compare import assert_same, duck

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
STREAM_MODES = set(requests.STREAM_MODES)


def params(url):
    query = url.split("?", 1)[1] if "?" in url else ""
    found = {}
    for piece in query.split("&"):
        if "=" in piece:
            name, value = piece.split("=", 1)
            found.setdefault(name.lower(), []).append(unquote_plus(value))
    return {k: ",".join(v) for k, v in found.items()}


def reference_route(url):
    p = params(url)
    if "s" in p:
        return "stream", p["s"], None, None, None
    if "d" in p:
        return "download", None, p["d"].replace(" ", "+"), None, None
    if p.get("trid") and p.get("email"):
        return "viral", None, None, p["trid"], p["email"]
    if p.get("sa"):
        return "sample", None, p["sa"].replace(" ", "+"), None, None
    return "none", None, None, None, None


def micros(ts):
    return (ts.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def reference_status(req, grants, tokens):
    route, cookie_name, key, trid, _ = reference_route(req.url)
    cookies = dict(req.cookies or {})
    now = micros(req.ts) * 10 + 621355968000000000
    if route == "none":
        return route, "no_route", None
    if route == "viral":
        return route, "ok", None
    if route == "stream":
        if cookie_name not in cookies:
            return route, "no_cookie", None
        key = cookies[cookie_name]
        if key is None:
            return route, "null_value", None
    g = grants.get(key)
    if g is None:
        return route, "bad_grant", key
    if route == "sample":
        return route, "ok", key
    if not now < g.expire_ticks:
        return route, "expired", key
    if route == "stream":
        return route, ("ok" if g.mode in STREAM_MODES else "unknown_mode"), key
    t = tokens.get(g.token_id)
    return route, ("ok" if t is not None and t.uses < t.max_uses else "bad_token"), key


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_route_and_authorize_match_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    reqs = {r.request_id: r for r in load(spark, data_dir, "media_requests").collect()}
    grants = {g.grant_key: g for g in load(spark, data_dir, "media_grants").collect()}
    tokens = {t.token_id: t for t in load(spark, data_dir, "download_tokens").collect()}
    routed = {r.request_id: tuple(r)[1:] for r in jobs.route_requests(spark, data_dir).collect()}
    assert routed == {i: reference_route(r.url) for i, r in reqs.items()}
    got = {r.request_id: (r.route, r.status, r.grant_key) for r in jobs.authorize_requests(spark, data_dir).collect()}
    assert got == {i: reference_status(r, grants, tokens) for i, r in reqs.items()}


def test_route_golden(spark):
    # URLs and keys made up for the test.
    df = spark.createDataFrame(
        [(1, "/m?s=&d=x"), (2, "/m?trid=1&email=&sa=x"), (3, "/m?sa="), (4, "/m?D=a+b%2"), (5, "/m?s=a&S=b")],
        "request_id long, url string",
    )
    got = {r.request_id: (r.route, r.cookie_name, r.grant_key) for r in requests.route(df).collect()}
    assert got == {1: ("stream", "", None), 2: ("sample", None, "x"), 3: ("none", None, None),
                   4: ("download", None, "a+b%2"), 5: ("stream", "a,b", None)}


def test_expiry_at_the_same_tick_is_refused(spark):
    # A grant and token made up for the test.
    ts = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    ticks = micros(ts) * 10 + 621355968000000000
    reqs = spark.createDataFrame([(1, "x", ts, "/m?d=K", {}, None, None)],
                                 "request_id long, session_id string, ts timestamp, url string, cookies map<string,string>, forwarded_for string, remote_addr string")
    grants = spark.createDataFrame([("K", 1, 1, "download", ticks, 128, None, "mp3", "f.mp3")],
                                   "grant_key string, media_id long, token_id long, mode string, expire_ticks long, bit_rate int, data string, media_tag string, save_to_file string")
    tokens = spark.createDataFrame([(1, 0, 5)], "token_id long, uses long, max_uses long")
    out = requests.authorize(requests.route(reqs), grants, tokens)
    assert out.first().status == "expired"
    assert requests.refusal_log(out).count() == 0


def reference_ip(forwarded, remote):
    address = forwarded if forwarded else remote
    if not address:
        return address, 0
    first = address.split(",", 1)[0].strip()
    parts = first.split(".")
    if len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p) <= 255 for p in parts):
        a, b, c, d = (int(p) for p in parts)
        return address, a * 16777216 + b * 65536 + c * 256 + d
    return address, None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resolve_clients(spark, request, which):
    data_dir = request.getfixturevalue(which)
    reqs = {r.request_id: r for r in load(spark, data_dir, "media_requests").collect()}
    rows = jobs.resolve_clients(spark, data_dir).collect()
    cookie_values = {v for r in reqs.values() for v in (r.cookies or {}).values()}
    new_ids = set()
    for r in rows:
        src = reqs[r.request_id]
        cookies = dict(src.cookies or {})
        assert r.is_new == ("vradio" not in cookies)
        if r.is_new:
            assert r.visitor_id not in cookie_values
            new_ids.add(r.visitor_id)
        else:
            assert r.visitor_id == cookies["vradio"]
        assert (r.client_address, r.ip_number) == reference_ip(src.forwarded_for, src.remote_addr)
    assert len(new_ids) == sum(1 for r in rows if r.is_new)
    again = {r.request_id: r.visitor_id for r in jobs.resolve_clients(spark, data_dir).collect()}
    assert again == {r.request_id: r.visitor_id for r in rows}


def test_ip_examples(spark):
    # Addresses made up for the test.
    df = spark.createDataFrame([("", "1.2.3.4"), ("", ""), (" 10.0.0.1 , 1.1.1.1", None), ("unknown", None), ("::1", None), ("1.2.3.256", None)],
                               "forwarded_for string, remote_addr string")
    from tessera.functions.network import client_address, ipv4_number

    got = [r.n for r in df.select(ipv4_number(client_address(F.col("forwarded_for"), F.col("remote_addr"))).alias("n")).collect()]
    assert got == [16909060, 0, 167772161, None, None, None]


def test_pacing_example(spark):
    chunks = spark.createDataFrame([(1, 1, "sample", 128, 65536, 1000)],
                                   "request_id long, seq int, mode string, bit_rate int, bytes long, elapsed_ms long")
    r = delivery.audit_rate(chunks).first()
    assert (r.ahead_bits, r.delay_ms) == (332288.0, 1730)


def test_play_events_golden(spark):
    # Signals made up for the test.
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def ms(n):
        return t0 + dt.timedelta(milliseconds=n)

    rows = [
        (1, "artist_radio", "start", t0, None, None), (1, "artist_radio", "end", ms(29_999), "eof", None),
        (2, "artist_radio", "start", t0, None, None), (2, "artist_radio", "end", ms(30_000), "disconnect", None),
        (3, "lib", "start", t0, None, None), (3, "lib", "end", ms(1000), "disconnect", None),
        (4, "download", "start", t0, None, 9), (4, "download", "end", ms(5), "disconnect", 9),
        (5, "sample_link", "start", t0, None, None), (6, "waveform", "start", t0, None, None),
        (7, "lib", "start", t0, None, None), (7, "lib", "end", ms(5), "error", None),
        (8, "lib", "end", ms(5), "eof", None), (8, "lib", "end", ms(5), "eof", None),
    ]
    signals = spark.createDataFrame(rows, "request_id long, mode string, kind string, ts timestamp, outcome string, token_id long")
    got = sorted((r.request_id, r.event_tag) for r in delivery.events_from_pairs(delivery.pair_signals(signals)).collect())
    assert got == [(1, "artist_radio_incomplete"), (1, "artist_radio_start"), (2, "artist_radio_complete"),
                   (2, "artist_radio_start"), (3, "lib_complete"), (3, "lib_start"), (4, "download_start"),
                   (5, "sample_link"), (7, "lib_start")]


def test_chunks_rejoin_to_files(spark, sf001):
    files = {r.media_id: bytes(r.content) for r in load(spark, sf001, "media_files").collect()}
    parts = {}
    for r in jobs.chunk_media(spark, sf001).collect():
        parts.setdefault(r.media_id, []).append((r.chunk_no, r.batch_no, bytes(r.chunk)))
        assert r.chunk_length == len(r.chunk) and 0 < r.chunk_length <= 65536
    for mid, content in files.items():
        got = sorted(parts.get(mid, []))
        assert b"".join(c for _, _, c in got) == content
        assert [n for n, _, _ in got] == list(range(1, len(got) + 1))
        assert all(b == (n - 1) // 10 + 1 for n, b, _ in got)


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_previews_match_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    import re

    files = {r.media_id: (r.length, bytes(r.content)) for r in load(spark, data_dir, "media_files").collect()}
    want = {}
    for g in load(spark, data_dir, "media_grants").collect():
        if g.mode not in requests.PREVIEW_MODES or g.media_id not in files:
            continue
        length, content = files[g.media_id]
        offset = 0
        if g.mode == "sample_link":
            text = (g.data or "").strip()
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
                continue
            offset = int(f32(f32(float(text)) * f32(float(length))))
            if offset < 0:
                continue
        count = min(30 * g.bit_rate * 1000 // 8, max(length - offset, 0))
        key = (g.media_id, offset, count)
        want[key] = (content[offset:offset + count], want.get(key, (None, 0))[1] + 1)
    got = {(r.media_id, r.start_offset, r.byte_count): (bytes(r.preview), r.grants) for r in jobs.extract_previews(spark, data_dir).collect()}
    assert got == want


def reference_sessions(reqs, routes):
    by_visitor = {}
    for r in reqs.values():
        cookie = (r.cookies or {}).get("vradio")
        visitor = cookie if cookie else "session:" + r.session_id
        by_visitor.setdefault(visitor, []).append((micros(r.ts), r.request_id))
    out = set()
    for v, items in by_visitor.items():
        items.sort()
        start = prev = items[0][0]
        seen = [routes[items[0][1]]]
        n = 1
        for us, rid in items[1:]:
            if us - prev > 30 * 60 * 1_000_000:
                out.add((v, start, prev, n, tuple(sorted(set(seen)))))
                start, seen, n = us, [], 0
            prev = us
            seen.append(routes[rid])
            n += 1
        out.add((v, start, prev, n, tuple(sorted(set(seen)))))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sessions_match_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    reqs = {r.request_id: r for r in load(spark, data_dir, "media_requests").collect()}
    routes = {r.request_id: r.route for r in jobs.route_requests(spark, data_dir).collect()}
    got = {(r.visitor, micros(r.session_start), micros(r.session_end), r.requests, tuple(r.routes))
           for r in jobs.listener_sessions(spark, data_dir).collect()}
    assert got == reference_sessions(reqs, routes)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_visitor_estimate_within_bound(spark, request, which):
    sf001 = request.getfixturevalue(which)
    exact = {}
    for r in load(spark, sf001, "media_requests").dropDuplicates(["request_id"]).collect():
        v = (r.cookies or {}).get("vradio")
        if v:
            exact.setdefault(r.ts.astimezone(dt.timezone.utc).date(), []).append(v)
    got = {r.request_date: r for r in jobs.approx_daily_visitors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, values in exact.items():
        assert got[day].requests == len(values)
        assert abs(got[day].visitors_est - len(set(values))) <= 0.05 * len(set(values))


def test_quantiles_within_rank_bound(spark, sf001):
    ends = {}
    for r in usage.playback_events(spark, sf001).filter("elapsed_ms IS NOT NULL").collect():
        ends.setdefault(r.mode, []).append(r.elapsed_ms)
    for r in usage.play_length_quantiles(spark, sf001).collect():
        values = sorted(ends[r.mode])
        assert r.plays == len(values)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_media_ids_come_from_the_start_of_the_name(spark, tmp_out):
    from tessera.sources.media import read_media

    for name in ("12.mp3", "7-live.wav", "song.mp3", "take2.wav"):
        with open(f"{tmp_out}/{name}", "wb") as f:
            f.write(b"made up")
    assert sorted(r.media_id or 0 for r in read_media(spark, tmp_out).select("media_id").collect()) == [0, 0, 7, 12]
