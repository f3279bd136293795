"""Corrected terms against comparing every pair of terms."""

import random
from collections import Counter

import pytest
from pyspark.sql import Row

from tessera.operators import spelling
from tessera.plans import search as jobs
from tessera.sources.tables import load
from tests.test_search import reference_ranking, reference_terms


def plain_distance(a, b):
    """The whole table of the distance, without a limit."""
    d = [[max(i, j) if not i or not j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def plain_correction(term, df):
    limit = 2 if len(term) >= 8 else 1
    if term in df or len(term) < 4 or any(c.isdecimal() for c in term):
        return None
    near = [(n, -df[t], t) for t in df if abs(len(t) - len(term)) <= limit and (n := plain_distance(term, t)) <= limit]
    return min(near)[2] if near else None


def test_distance():
    rng = random.Random(15)
    words = ["".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(120)]
    for a in words:
        for b in words[:40]:
            for limit in (1, 2):
                assert spelling.distance(a, b, limit) == min(plain_distance(a, b), limit + 1)


def test_corrections_equal_comparing_every_pair(spark):
    # Words made up for the test, with few letters so that many are close; some are longer than the part deletions are tried in.
    rng = random.Random(16)
    word = lambda: "".join(rng.choices("abcd", k=rng.choice([3, 4, 5, 7, 8, 9, 12, 16])))
    df = {word(): rng.randint(1, 3) for _ in range(400)}

    def slip(w):
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(len(w) or 1)
            w = rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice("abcd") + w[i:], w[:i] + rng.choice("abcd") + w[i + 1 :], w[:i] + w[i + 1 : i + 2] + w[i : i + 1] + w[i + 2 :]])
        return w

    asked = sorted({slip(w) for w in df for _ in range(3)} | {"abcd1", "", "x" * 3000, *list(df)[:50]})
    got = spelling.corrections(spark.createDataFrame([(w,) for w in asked], "term string"), spark.createDataFrame(list(df.items()), "term string, df long"))
    want = {w: c for w in asked if (c := plain_correction(w, df))}
    assert {r.term: r.correction for r in got.collect()} == want and len(want) > 500


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_texts_of_the_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = load(spark, data_dir, "code_docs").collect()
    df = Counter(t for d in docs for t in set(reference_terms(d.description)))
    texts = [("search", r.query_id, r.query_text) for r in load(spark, data_dir, "code_searches").collect()]
    texts += [("goods", r.text_id, r.description) for r in load(spark, data_dir, "goods_texts").collect()]
    known, want = {}, {}
    for source, i, text in texts:
        words = reference_terms(text)
        for w in words:
            known.setdefault(w, plain_correction(w, df))
        if any(known[w] for w in words):
            want[source, i] = (words, [known[w] or w for w in words])
    rows = jobs.search_despite_typos(spark, data_dir).collect()
    assert {(r.source, r.text_id): (r.terms, r.corrected) for r in rows} == want and len(rows) == len(want) > 0
    ranked = reference_ranking(docs, [Row(query_id=i, query_text=" ".join(r.corrected), top_n=1) for i, r in enumerate(rows)])
    assert [r.best_code_id for r in rows] == [code for _, _, code, _ in ranked]
