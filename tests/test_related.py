import random
from collections import defaultdict

import pytest

from tessera.operators.related import related_media
from tessera.plans import media, usage


def by_hand(heard, n=10):
    listeners = defaultdict(set)
    for medium, visitor in heard:
        if medium is not None and visitor is not None:
            listeners[medium].add(visitor)
    rows = set()
    for a, mine in listeners.items():
        rated = [(-len(mine & other) / len(mine | other), b, len(mine & other)) for b, other in listeners.items() if b != a and mine & other]
        rows |= {(a, i, b, common, -s) for i, (s, b, common) in enumerate(sorted(rated)[:n], 1)}
    return rows


@pytest.mark.parametrize("part", [3, 1024])
def test_related_media_equals_comparing_all(spark, part):
    rng = random.Random(4)
    heard = [(rng.randrange(60), f"v{int(rng.paretovariate(0.7)) % 40}") for _ in range(500)]
    heard += [(m, "everyone") for m in range(50, 90)] + [(None, "v1"), (3, None), (500, "alone")]
    df = spark.createDataFrame(heard, "media_id long, visitor string")
    got = [tuple(r) for r in related_media(df, part=part).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(heard)


def test_no_listeners(spark):
    assert related_media(spark.createDataFrame([], "media_id long, visitor string")).count() == 0


def test_related_media_of_the_logs(spark, sf001):
    done = {r.request_id for r in usage.playback_events(spark, sf001).collect() if r.event_tag.endswith("_complete")}
    heard = [
        (r.media_id, r.cookies.get("vradio") or f"session:{r.session_id}")
        for r in media.authorized_requests(spark, sf001).select("request_id", "media_id", "cookies", "session_id").collect()
        if r.request_id in done
    ]
    got = {tuple(r) for r in usage.related_media(spark, sf001).collect()}
    assert got and got == by_hand(heard)
