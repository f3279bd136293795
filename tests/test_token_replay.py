"""Token admission against judging one request after another."""

import datetime as dt
import random

import pytest

from tessera.operators import token_replay
from tessera.plans import media, usage
from tessera.sources.tables import load

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def plain(requests, completions, tokens):
    """requests: (id, token, time); completions: id to time; tokens: token to (uses, maximum)."""
    admitted, out = {}, {}
    for i, token, ts in sorted(requests, key=lambda r: (r[2], r[0])):
        if token not in tokens:
            out[i] = (token, None, None, False)
            continue
        uses, most = tokens[token]
        then = uses + sum(done <= ts for done in admitted.get(token, []))
        out[i] = (token, then, most, then < most)
        if then < most and i in completions:
            admitted.setdefault(token, []).append(completions[i])
    return out


def found(df):
    return {r.request_id: tuple(r[1:]) for r in df.collect()}


def test_replay_equals_judging_in_turn(spark):
    # Requests made up for the test, with ties in time and completions before, at and after their request.
    rng = random.Random(14)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    tokens = {t: (rng.randint(0, 2), rng.choice([0, 1, 3, 8, 400])) for t in range(12)}
    requests = [(i, rng.choice([0, 0, 0, *range(13), None]), at(rng.randint(0, 900))) for i in range(1500)]
    completions = {i: ts + dt.timedelta(minutes=rng.choice([-5, 0, 0, 1, 7, 60, 600])) for i, _, ts in requests if rng.random() < 0.7}
    got = token_replay.replay(
        spark.createDataFrame(requests, "request_id long, token_id long, ts timestamp"),
        spark.createDataFrame(list(completions.items()), "request_id long, event_ts timestamp"),
        spark.createDataFrame([(t, *u) for t, u in tokens.items()], "token_id long, uses long, max_uses long"), span_hours=1,
    )
    want = plain(requests, completions, tokens)
    assert found(got) == want and len({w[3] for w in want.values()}) == 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_downloads_of_the_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    judged = media.authorized_requests(spark, data_dir).filter("route = 'download' and status in ('ok', 'bad_token')")
    requests = [(r.request_id, r.token_id, r.ts) for r in judged.select("request_id", "token_id", "ts").collect()]
    done = {r.request_id: r.event_ts for r in usage.download_events(spark, data_dir).filter("event_tag = 'download_complete'").collect()}
    tokens = {r.token_id: (r.uses, r.max_uses) for r in load(spark, data_dir, "download_tokens").collect()}
    assert requests and found(usage.replay_token_admission(spark, data_dir)) == plain(requests, done, tokens)
