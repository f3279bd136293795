"""K-means with dealt dimensions against a plain loop over all vectors."""

import hashlib
import math

import numpy as np

from tessera.llm import clustering


def plain(rows, count, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:count]
    centres = [v for _, v in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for i, members in groups.items():
            centres[i] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: near(v) for i, v in kept}
    total = lambda c: sum(d for d, k in found.values() if c in (None, k))
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return {i: (k, d, total(k), total(None), digest(k)) for i, (d, k) in found.items()}


def test_clusters_equal_a_plain_loop(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # copies tie at every distance
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [math.nan] * 64), (904, [math.inf] * 64), (905, [])]
    table = spark.createDataFrame([(*r, "own") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    want = plain(rows, 7, 3)
    for columns in (32, 24, 64):
        monkeypatch.setattr(clustering, "COLUMNS", columns)
        got = clustering.clusters(table.repartition(5), count=7, rounds=3).collect()
        assert {r.vec_id: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_large_components_stay_exact():
    rows, centres = np.array([[1 << 27, -(1 << 27), 3]]), np.array([[-(1 << 27), 1 << 27, 1]])
    assert clustering.partial_distances(rows, centres).tolist() == [[2 * (1 << 28) ** 2 + 4]]


def test_few_vectors_repeated_rows_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [1.0] * 64)], "vec_id long, embedding array<float>")
    rows = clustering.clusters(few).collect()
    assert len(rows) == 3 and {r.distance for r in rows} == {0} and {r.inertia for r in rows} == {0}
    assert clustering.clusters(few.limit(0)).count() == 0
