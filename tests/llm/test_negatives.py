"""Hard negatives against sorting all scores."""

import math

import numpy as np

from tessera.llm import negatives


def plain(rows, anchors):
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = []
    for a in anchors:
        label, v = kept[a]
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in kept.items() if i != a)
        for s, p in [(-s, i) for s, i in ranked if kept[i][0] == label][:5]:
            inside = [(-t, i) for t, i in ranked if kept[i][0] != label and 50 * s <= -100 * t <= 95 * s]
            out += [(a, p, k, i, s, t) for k, (t, i) in enumerate(inside[:3], 1)]
    return sorted(out)


def test_negatives_equal_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 64)
    monkeypatch.setattr(negatives, "SLAB", 20)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(6, 24))
    rows = [(i, int(i % 5), (centre[i % 6] + rng.normal(size=24) * 0.8).tolist()) for i in range(400)]
    rows += [(400 + i, int(i % 2), rows[10][2]) for i in range(30)]  # copies tie at every score
    rows += [(500, 7, rows[0][2]), (501, 0, [0.0] * 24), (502, 0, [-x for x in rows[5][2]])]
    odd = [(600, None, rows[0][2]), (601, 1, None), (602, 1, [None] * 24), (603, 1, [math.nan] * 24), (604, 1, [-math.inf] * 24), (None, 1, rows[0][2]), (605, 1, [1.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, score int")
    got = negatives.hard_negatives(table.repartition(3), table.where("vec_id % 10 = 0 or vec_id > 498"))
    want = plain(rows, [i for i, _, _ in rows if i % 10 == 0 or i > 498])
    assert len(want) > 300 and sorted(tuple(r) for r in got.collect()) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, [1.0, 0.0]), (1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.0]), (3, 1, [0.9, 0.1])], "vec_id long, label int, embedding array<double>")
    got = negatives.hard_negatives(rows, rows.where("vec_id = 1")).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in got] == [(1, 2, 3)]
    assert negatives.hard_negatives(rows, rows.limit(0)).count() == 0
    assert negatives.hard_negatives(rows.limit(0), rows).count() == 0


def test_columns_are_dropped_before_all_are_read():
    rng = np.random.default_rng(5)
    rows = rng.integers(-50, 50, (2000, 64))
    rows[:3] = 200
    block, seen = negatives.Columns(np.arange(2000), np.zeros(2000), rows), []

    def keep(least, most):
        seen.append(len(least))
        return most >= np.partition(least, len(least) - 3)[len(least) - 3] if len(least) > 3 else most >= -np.inf

    found, _ = block.scan(np.full(64, 100.0), np.arange(2000), keep)
    assert sorted(found) == [0, 1, 2] and seen[0] == 2000 and seen[-1] == 3 and sum(seen) < 8 * 2000
