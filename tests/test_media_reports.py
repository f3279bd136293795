"""Reports built on admission and usage events, checked against plain Python
computations over the collected tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tessera.plans import media as jobs
from tessera.plans import usage
from tessera.sources.tables import load
from tests.test_media import reference_ip, reference_route, reference_status

UTC = dt.timezone.utc
RADIO = {"release_radio", "people_radio", "person_radio", "artist_radio", "feature_radio", "decibel_radio"}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def world(spark, request):
    data_dir = request.getfixturevalue(request.param)
    reqs = {r.request_id: r for r in load(spark, data_dir, "media_requests").collect()}
    grants = {g.grant_key: g for g in load(spark, data_dir, "media_grants").collect()}
    tokens = {t.token_id: t for t in load(spark, data_dir, "download_tokens").collect()}
    files = {f.media_id: f for f in load(spark, data_dir, "media_files").collect()}
    auth = {}
    for i, r in reqs.items():
        route, status, key = reference_status(r, grants, tokens)
        g = grants.get(key) if key is not None else None
        if route == "viral":
            trid = reference_route(r.url)[3]
            media_id = int(trid) if trid.strip().lstrip("+-").isdigit() else None
            auth[i] = dict(route=route, status=status, key=None, mode="viral_download", media_id=media_id, token_id=None, grant=None)
        else:
            auth[i] = dict(route=route, status=status, key=key, mode=g.mode if g else None,
                           media_id=g.media_id if g else None, token_id=g.token_id if g else None, grant=g)
    return data_dir, reqs, grants, files, auth


def day(ts):
    return ts.astimezone(UTC).date()


def test_describe_responses(spark, world):
    data_dir, reqs, grants, files, auth = world
    want = {}
    for i, a in auth.items():
        if a["status"] != "ok":
            continue
        g = a["grant"]
        if a["route"] == "stream" and a["mode"] == "waveform":
            ctype = "application/xml"
        elif a["route"] == "download" and g.media_tag == "wav":
            ctype = "audio/x-wav"
        else:
            ctype = "audio/mpeg"
        attach = g.save_to_file if a["route"] == "download" else None
        if a["route"] == "sample":
            length = 30 * g.bit_rate * 1000 // 8
        else:
            length = files[a["media_id"]].length if a["media_id"] in files else None
        want[i] = (a["route"], a["mode"], a["media_id"], ctype, attach, length)
    got = {r.request_id: tuple(r)[1:] for r in jobs.describe_responses(spark, data_dir).collect()}
    assert got == want


def test_rejections(spark, world):
    data_dir, reqs, grants, files, auth = world
    logged = {"no_cookie", "null_value", "bad_grant", "unknown_mode"}
    want = {i: (reqs[i].session_id, reqs[i].ts, a["status"]) for i, a in auth.items() if a["status"] in logged}
    got = {r.request_id: (r.session_id, r.ts, r.reason) for r in jobs.rejected_requests(spark, data_dir).collect()}
    assert got == want
    per = defaultdict(lambda: (set(), set()))
    for i, a in auth.items():
        if a["status"] != "ok":
            key = (day(reqs[i].ts), a["status"])
            per[key][0].add(i)
            per[key][1].add(reqs[i].session_id)
    got_days = {(r.request_date, r.status): (r.requests, r.sessions) for r in jobs.rejections_by_day(spark, data_dir).collect()}
    assert got_days == {k: (len(a), len(b)) for k, (a, b) in per.items()}


def test_grant_reuse(spark, world):
    data_dir, reqs, grants, files, auth = world
    clients = {}
    for i, r in reqs.items():
        cookies = dict(r.cookies or {})
        clients[i] = ("vradio" not in cookies, cookies.get("vradio"), reference_ip(r.forwarded_for, r.remote_addr)[1])
    acc = defaultdict(list)
    for i, a in auth.items():
        if a["key"] is not None and a["key"] in grants:
            acc[a["key"]].append(i)
    want = {}
    for key, ids in acc.items():
        want[key] = (
            grants[key].mode, len(ids),
            sum(auth[i]["status"] == "ok" for i in ids), sum(auth[i]["status"] == "expired" for i in ids),
            len({clients[i][1] for i in ids if not clients[i][0]}),
            len({clients[i][2] for i in ids if clients[i][2] not in (None, 0)}),
            min(reqs[i].ts for i in ids), max(reqs[i].ts for i in ids),
        )
    got = {r.grant_key: tuple(r)[1:] for r in jobs.grant_reuse(spark, data_dir).collect()}
    assert got == want


def test_download_batches(spark, world):
    data_dir, reqs, grants, files, auth = world
    want = {}
    for i, a in auth.items():
        if a["status"] == "ok" and a["route"] in ("download", "viral") and a["media_id"] in files:
            n = len(files[a["media_id"]].content)
            chunks = -(-n // 65536)
            want[i] = (a["media_id"], n, chunks, chunks // 10 + 1)
    got = {r.request_id: tuple(r)[1:] for r in jobs.download_batches(spark, data_dir).collect()}
    assert got == want


def test_event_reports(spark, world):
    data_dir, reqs, grants, files, auth = world
    events = usage.usage_event_log(spark, data_dir).collect()
    hourly = defaultdict(lambda: [0, 0, 0])
    for e in events:
        hour = e.event_ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)
        c = hourly[(hour, e.mode)]
        t = e.event_tag
        c[0] += t.endswith("_start")
        c[1] += t.endswith("_complete") or t in ("sample_link", "viral_download")
        c[2] += t.endswith("_incomplete")
    got = {(r.window_start.astimezone(UTC), r.mode): [r.starts, r.completes, r.incompletes]
           for r in usage.hourly_play_counts(spark, data_dir).collect()}
    assert got == dict(hourly)

    plays = Counter()
    for e in events:
        if e.mode in RADIO and e.event_tag.endswith("_complete") and auth.get(e.request_id, {}).get("media_id") is not None:
            plays[(day(e.event_ts), auth[e.request_id]["media_id"])] += 1
    by_day = defaultdict(list)
    for (d, m), n in plays.items():
        by_day[d].append((-n, m))
    want_top = {(d, k + 1): (m, -n) for d, items in by_day.items() for k, (n, m) in enumerate(sorted(items)[:10])}
    got_top = {(r.play_date, r.rank_pos): (r.media_id, r.payable_plays) for r in usage.top_media_by_plays(spark, data_dir).collect()}
    assert got_top == want_top

    daily = defaultdict(lambda: [set(), 0, 0, 0, 0, 0, 0])
    for i, a in auth.items():
        row = daily[day(reqs[i].ts)]
        row[0].add(i)
        row[1] += a["status"] == "ok"
        row[2] += a["status"] not in ("ok", "no_route")
    for e in events:
        row = daily[day(e.event_ts)]
        t = e.event_tag
        row[3] += t.endswith("_start")
        row[4] += e.mode in RADIO and t.endswith("_complete")
        row[5] += e.mode in RADIO and t.endswith("_incomplete")
        row[6] += t in ("download_complete", "viral_download")
    want_daily = {d: (len(r[0]), *r[1:]) for d, r in daily.items()}
    want_daily = {d: v for d, v in want_daily.items() if any(v)}
    got_daily = {r.day: tuple(r)[1:] for r in usage.daily_usage_summary(spark, data_dir).collect()}
    assert got_daily == want_daily
