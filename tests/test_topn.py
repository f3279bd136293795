"""Top-n search by blocks against adding up all weights."""

import random

import pyarrow as pa

from tessera.operators import topn


def made_up(documents=3000, words=60):
    """Documents of 1 to 40 words; a word weighs less in a longer document."""
    rng, rows = random.Random(12), []
    for code in rng.sample(range(10**6), documents):
        dl = rng.randint(1, 40)
        rows += [(f"t{w}", code, dl, round(rng.choice([1.0, 1.5]) / (1 + dl / 10), 3)) for w in {int(words * rng.random() ** 2) for _ in range(dl)}]
    return rows


def plain(rows, terms, count):
    total = {}
    for term, code, _, weight in rows:
        if term in terms:
            total[code] = total.get(code, 0) + weight
    return sorted(((-round(s, 6), c) for c, s in total.items()))[:count]


def test_best_documents_without_scoring_most_of_them():
    rows = made_up()
    index = topn.BlockIndex(pa.table(dict(zip(("term", "code_id", "dl", "weight"), map(list, zip(*rows))))))
    rng, matching = random.Random(13), 0
    for _ in range(200):
        terms, count = [f"t{int(70 * rng.random())}" for _ in range(rng.randint(1, 5))], rng.choice([0, 1, 3, 10, 5000])
        terms = list(dict.fromkeys(terms))
        codes, scores = index.search(terms, count)
        assert [(-s, c) for s, c in zip(scores, codes)] == plain(rows, set(terms), count)
    index.scored = 0
    for a in range(20):
        index.search([f"t{a}", f"t{a + 9}"], 3)
        matching += sum(r[0] in (f"t{a}", f"t{a + 9}") for r in rows)
    assert index.scored < matching / 3


def test_parts_give_the_same_result(spark):
    rows = made_up(300)
    weights = spark.createDataFrame(rows, "term string, code_id long, dl long, weight double")
    asked = spark.createDataFrame([(1, 5, ["t1", "t2"]), (2, 3, ["t9"]), (3, 2, ["none"]), (4, None, ["t1"]), (5, 2, [])], "query_id long, top_n int, terms array<string>")
    whole, parts = (sorted(topn.top_matches(weights, asked, limit).collect()) for limit in (topn.PART_WEIGHTS, len(rows) // 3))
    assert whole == parts and [(-r.score, r.code_id) for r in whole if r.query_id == 1] == plain(rows, {"t1", "t2"}, 5)
    assert {r.query_id for r in whole} == {1, 2}
    assert topn.top_matches(weights.limit(0), asked).count() == 0
