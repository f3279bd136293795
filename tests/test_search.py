import math
import unicodedata
from collections import Counter

import pytest
import regex

from tessera.functions.text import STOP_WORDS
from tessera.plans import search as jobs
from tessera.sources.tables import load


def reference_terms(text):
    """Straightforward Python statement of the analyzer."""
    if text is None:
        return []
    folded = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    out = []
    for piece in regex.split(r"[^\p{L}\p{Nd}]+", folded.lower()):
        if not piece:
            continue
        if len(piece) > 3 and piece.endswith("s") and not piece.endswith("ss"):
            piece = piece[:-1]
        if piece not in STOP_WORDS:
            out.append(piece)
    return out


def test_analyzer_laws(spark):
    # Texts made up for the test.
    df = spark.createDataFrame(
        [(1, "Purée of COWS"), (2, "glass  cow\tpuree"), (3, None), (4, "the a of"), (5, "Café ÉTÉS")],
        "code_id long, description string",
    )
    got = {}
    for r in jobs.search.analyze(df).collect():
        got.setdefault(r.code_id, []).append((r.pos, r.term))
    assert [t for _, t in sorted(got[1])] == ["puree", "cow"]
    assert [t for _, t in sorted(got[2])] == ["glass", "cow", "puree"]
    assert 3 not in got and 4 not in got
    assert [t for _, t in sorted(got[5])] == ["cafe", "ete"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analyze_matches_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = load(spark, data_dir, "code_docs").collect()
    want = sorted((d.code_id, i + 1, t) for d in docs for i, t in enumerate(reference_terms(d.description)))
    got = sorted(tuple(r) for r in jobs.analyze_text(spark, data_dir).collect())
    assert got == want


def reference_ranking(docs, queries):
    terms = {d.code_id: reference_terms(d.description) for d in docs}
    n = len(terms)
    avg = sum(len(t) for t in terms.values()) / n
    df = Counter(t for ts in terms.values() for t in set(ts))
    idf = {t: math.log(1 + (n - c + 0.5) / (c + 0.5)) for t, c in df.items()}
    tf = {k: Counter(ts) for k, ts in terms.items()}
    out = []
    for q in queries:
        qt = set(reference_terms(q.query_text))
        scores = {}
        for code, counts in tf.items():
            hit = [t for t in qt if t in counts]
            if hit:
                dl = len(terms[code])
                scores[code] = round(sum(idf[t] * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * dl / avg)) for t in hit), 6)
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[: q.top_n]
        out += [(q.query_id, i + 1, code, s) for i, (code, s) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rank_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = load(spark, data_dir, "code_docs").collect()
    queries = load(spark, data_dir, "code_searches").collect()
    want = reference_ranking(docs, queries)
    got = [tuple(r) for r in jobs.freetext_rank(spark, data_dir).collect()]
    assert len(got) == len(want)
    want_keys = {(q, p): (c, s) for q, p, c, s in want}
    for q, p, c, s in got:
        wc, ws = want_keys[(q, p)]
        assert abs(s - ws) <= 2e-6 and (c == wc or abs(s - ws) <= 2e-6)


def test_index_laws(spark, sf001):
    post = jobs.build_search_index(spark, sf001)
    lengths = jobs.document_lengths(spark, sf001)
    per_doc = {r.code_id: r.s for r in post.groupBy("code_id").agg({"tf": "sum"}).withColumnRenamed("sum(tf)", "s").collect()}
    for r in lengths.collect():
        assert per_doc.get(r.code_id, 0) == r.dl
    assert lengths.select("n_docs").distinct().count() == 1


def test_refresh_equals_rebuild(spark, sf001):
    from tessera.operators import search
    from tessera.plans import feedback

    refreshed = feedback.refresh_search_index(spark, sf001)
    rebuilt = search.postings(feedback.weekly_feedback_fold(spark, sf001)).select("term", "code_id", "tf")
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0


def test_search_filter_after_cut(spark):
    from tessera.operators import search

    docs = spark.createDataFrame([(3, " Bovine cows"), (4, " Bovine beef")], "code_id long, description string")
    codes = spark.createDataFrame([(3, 2, "cows", True, 2), (4, 2, "beef", True, 1)],
                                  "code_id long, parent_id long, description string, is_taxable boolean, system_id int")
    queries = spark.createDataFrame([(1, "cows beef", 1, 2)], "query_id long, query_text string, system_id int, top_n int")
    hits = search.rank(search.postings(docs), docs, queries)
    assert [r.code_id for r in hits.orderBy("rank_pos").collect()] == [3, 4]
    assert [r.code_id for r in search.search(hits, docs, codes, queries).collect()] == [4]


def test_zero_hits_reasons(spark, sf001):
    rows = jobs.search_zero_hits(spark, sf001).collect()
    assert {r.reason for r in rows} <= {"no_terms", "no_match"}
    for r in rows:
        assert (r.reason == "no_terms") == (len(r.terms) == 0)
        assert list(r.terms) == sorted(set(reference_terms(r.query_text)))


def test_top_terms_exact(spark, sf001):
    queue = load(spark, sf001, "code_feedback").collect()
    counts = Counter(t for r in queue for t in reference_terms(r.description))
    got = jobs.approx_top_feedback_terms(spark, sf001).collect()
    assert len(got) == min(100, len(counts))
    for r in got:
        assert r.est_count == counts[r.term]
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert all(counts[r.term] >= hundredth for r in got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unmatched_search_terms(spark, request, which):
    data_dir = request.getfixturevalue(which)
    indexed = {t for d in load(spark, data_dir, "code_docs").collect() for t in reference_terms(d.description)}
    want = Counter()
    for q in load(spark, data_dir, "code_searches").collect():
        for t in set(reference_terms(q.query_text)) - indexed:
            want[t] += 1
    got = {r.term: r.searches for r in jobs.unmatched_search_terms(spark, data_dir).collect()}
    assert got == dict(want)


def test_custom_stop_words(spark):
    # Text made up for the test.
    df = spark.createDataFrame([(1, "the red cows of beef")], "code_id long, description string")
    got = [r.term for r in jobs.search.analyze(df, stop_words=("red",)).orderBy("pos").collect()]
    assert got == ["the", "cow", "of", "beef"]


def test_hangul_and_emoji_fold_like_nfd(spark):
    # Mixed-script texts made up for the test.
    texts = ["한국어 검색 Café", "김치찌개 😀 résumé", "ㄱ 가각 힣", "plain words only"]
    df = spark.createDataFrame(list(enumerate(texts)), "code_id long, description string")
    got = {}
    for r in jobs.search.analyze(df).orderBy("code_id", "pos").collect():
        got.setdefault(r.code_id, []).append(r.term)
    assert got == {i: reference_terms(t) for i, t in enumerate(texts) if reference_terms(t)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lengths_and_idf_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = load(spark, data_dir, "code_docs").collect()
    terms = {d.code_id: reference_terms(d.description) for d in docs}
    n = len(docs)
    avg = sum(len(t) for t in terms.values()) / n
    for r in jobs.document_lengths(spark, data_dir).collect():
        assert (r.dl, r.n_docs) == (len(terms[r.code_id]), n) and abs(r.avg_dl - avg) < 1e-9
    df = Counter(t for ts in terms.values() for t in set(ts))
    got = {r.term: (r.df, r.idf) for r in jobs.term_document_frequency(spark, data_dir).collect()}
    assert set(got) == set(df)
    for term, (count, value) in got.items():
        assert count == df[term] and abs(value - math.log(1 + (n - count + 0.5) / (count + 0.5))) < 1e-12


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_codes_filter_after_cut(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ranked = {(r.query_id, r.rank_pos): r for r in jobs.freetext_rank(spark, data_dir).collect()}
    systems = {c.code_id: c.system_id for c in load(spark, data_dir, "tariff_codes").collect()}
    texts = {d.code_id: d.description for d in load(spark, data_dir, "code_docs").collect()}
    wanted = {q.query_id: q.system_id for q in load(spark, data_dir, "code_searches").collect()}
    want = {
        key: (h.code_id, texts[h.code_id], systems[h.code_id], h.score)
        for key, h in ranked.items()
        if h.code_id in systems and (wanted[key[0]] is None or systems[h.code_id] == wanted[key[0]])
    }
    got = {(r.query_id, r.rank_pos): (r.code_id, r.description, r.system_id, r.score) for r in jobs.search_codes(spark, data_dir).collect()}
    assert got == want
