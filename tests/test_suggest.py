from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import suggest
from tessera.sources.tables import load


def test_held_out_accuracy_on_built_texts(spark):
    """Codes with their own words plus shared noise words; one code holds a
    large share of the rows. Trained on four fifths, scored on the rest."""
    import random

    rng = random.Random(7)
    noise = [f"noise{i}" for i in range(40)]
    own = {code: [f"w{code}x{i}" for i in range(6)] for code in range(1, 21)}
    rows = []
    for i in range(4000):
        code = 1 if rng.random() < 0.3 else rng.randint(2, 20)
        words = rng.sample(own[code], 2) + rng.sample(noise, 4)
        rng.shuffle(words)
        rows.append((i, code, " ".join(words).upper() if i % 7 == 0 else " ".join(words)))
    feedback = spark.createDataFrame(rows, "id long, code_id long, description string")
    codes = spark.createDataFrame([(c, 0, None, True, 1) for c in own],
                                  "code_id long, parent_id long, description string, is_taxable boolean, system_id int")
    docs = spark.createDataFrame([], "code_id long, description string")
    train_rows, test_rows = feedback.filter(F.col("id") < 3200), feedback.filter(F.col("id") >= 3200)
    model = suggest.train(suggest.training_texts(train_rows, docs, codes)).cache()
    texts = test_rows.select(F.col("id").alias("text_id"), F.col("description").alias("text"))
    picked = {r.text_id: r.code_id for r in suggest.suggest(model, texts).collect()}
    truth = {r.id: r.code_id for r in test_rows.collect()}
    accuracy = sum(1 for i, c in truth.items() if picked.get(i) == c) / len(truth)
    majority = Counter(c for _, c, _ in rows[:3200]).most_common(1)[0][0]
    baseline = sum(1 for c in truth.values() if c == majority) / len(truth)
    assert accuracy > 0.95 > baseline


def test_model_on_the_tables(spark, sf001):
    from tessera.plans.suggest import code_suggestion_model

    model = code_suggestion_model(spark, sf001)
    known = {r.code_id for r in load(spark, sf001, "tariff_codes").collect()}
    rows = model.collect()
    assert rows and {r.code_id for r in rows} <= known
    assert all(r.log_prob < 0 and r.unseen_log_prob < r.log_prob for r in rows)


def test_model_probabilities_sum_to_one(spark):
    examples = spark.createDataFrame([(1, "red cow"), (1, "red"), (2, "blue goat")], "code_id long, text string")
    model = suggest.train(examples)
    rows = model.collect()
    vocab = {r.term for r in rows}
    import math

    for code in (1, 2):
        mine = [r for r in rows if r.code_id == code]
        seen = sum(math.exp(r.log_prob) for r in mine)
        unseen = (len(vocab) - len(mine)) * math.exp(mine[0].unseen_log_prob)
        assert abs(seen + unseen - 1) < 1e-9
    texts = spark.createDataFrame([(10, "a red thing"), (11, "goat"), (12, "zzz")], "text_id long, text string")
    got = {r.text_id: r.code_id for r in suggest.suggest(model, texts).collect()}
    assert got == {10: 1, 11: 2}


def test_search_suggestions_match_brute_force(spark, sf001):
    import math

    from tessera.plans.suggest import search_code_suggestions
    from tests.test_search import reference_terms

    known = {r.code_id for r in load(spark, sf001, "tariff_codes").collect()}
    examples = [(r.code_id, r.description) for r in load(spark, sf001, "code_feedback").collect()]
    examples += [(r.code_id, r.description) for r in load(spark, sf001, "code_docs").collect()]
    examples = [(c, t) for c, t in examples if c in known and t is not None]
    counts, totals, n_examples = {}, Counter(), Counter()
    for code, text in examples:
        n_examples[code] += 1
        for term in reference_terms(text):
            counts[(code, term)] = counts.get((code, term), 0) + 1
            totals[code] += 1
    vocab = len({t for _, t in counts})
    by_term = {}
    for (code, term), n in counts.items():
        by_term.setdefault(term, []).append((code, n))
    want = {}
    for q in load(spark, sf001, "code_searches").collect():
        words = reference_terms(q.query_text)
        scores = {}
        for term in words:
            for code, n in by_term.get(term, []):
                scores.setdefault(code, 0.0)
                scores[code] += math.log((n + 1) / (totals[code] + vocab)) - math.log(1 / (totals[code] + vocab))
        for code in scores:
            scores[code] += math.log(n_examples[code] / len(examples)) + len(words) * math.log(1 / (totals[code] + vocab))
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for pos, (code, score) in enumerate(ranked, start=1):
            want[(q.query_id, pos)] = (code, score)
    got = {(r.query_id, r.rank_pos): (r.code_id, r.score) for r in search_code_suggestions(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (code, score) in got.items():
        assert abs(score - want[key][1]) < 1e-6
        assert code == want[key][0] or abs(score - want[key][1]) < 1e-9


def test_parts_give_the_best_of_all_codes(spark):
    """Every code shares a common word with every text; codes and texts are dealt into several parts."""
    import random

    rng = random.Random(5)
    rows = [(code, " ".join(rng.choices([f"w{i}" for i in range(30)], range(30, 0, -1), k=rng.randint(1, 60)))) for code in range(1500) for _ in range(1 + code % 3)]
    model = suggest.train(spark.createDataFrame(rows, "code_id long, text string")).cache()
    asked = [(i, " ".join(rng.choices([f"w{i}" for i in range(33)], k=rng.randint(1, 5)))) for i in range(60)] + [(60, ""), (None, "w1 w2")]
    known = {}
    for r in model.collect():
        known.setdefault(r.code_id, {})[r.term] = r
    want = {}
    for i, text in asked:
        words, scores = text.split(), []
        for code, of in known.items():
            hits = [of[w].log_prob - of[w].unseen_log_prob for w in words if w in of]
            if hits:
                any_row = next(iter(of.values()))
                scores.append((-(any_row.log_prior + len(words) * any_row.unseen_log_prob + sum(hits)), code))
        want |= {(i, place): (code, -score) for place, (score, code) in enumerate(sorted(scores)[:3], start=1)}
    texts = spark.createDataFrame(asked, "text_id long, text string")
    for limits in ({}, {"part_rows": 500, "part_texts": 20}):
        got = {(r.text_id, r.rank_pos): (r.code_id, r.score) for r in suggest.suggest(model, texts, 3, **limits).collect()}
        assert {key: code for key, (code, _) in got.items()} == {key: code for key, (code, _) in want.items()}
        assert all(abs(score - want[key][1]) < 1e-9 for key, (_, score) in got.items())
    # Pairs of text and code are not written out: no join of texts with the model.
    plain = spark.createDataFrame(model.toArrow())
    assert "Join" not in suggest.suggest(plain, texts, 3)._jdf.queryExecution().optimizedPlan().toString()
