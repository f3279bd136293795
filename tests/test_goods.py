"""Suggested codes: held-out hits, laws, and a plain computation of the scores."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import goods
from tessera.plans.suggest import code_suggestion_quality
from tessera.sources.tables import load

CODES = "code_id long, parent_id long, description string"
TEXTS = "text_id long, code_id long, description string"


def made_up(spark):
    codes = [(1, 0, "live animals"), (2, 1, "cows"), (3, 1, "Goats"), (4, 0, None), (5, 4, "steel bolts")]
    texts = [(1, 2, "two brown cows"), (2, 2, "a cow"), (3, 3, "goat kids"), (4, 9, "cows of no code"), (6, 5, None), (7, 5, "bolt")]
    return spark.createDataFrame(codes, CODES), spark.createDataFrame(texts, TEXTS)


def runs(text):
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    return [f" {w} "[i : i + 3] for w in words for i in range(len(w))]


def plain_best(codes, texts, text):
    tree, used = {c: (p, d) for c, p, d in codes}, Counter(c for _, c, _ in texts)
    seen = {c: Counter() for c in tree}
    for c, (p, d) in tree.items():
        for r in runs(d):
            seen[c][r] += goods.OWN
        for r in runs(tree[p][1]) if p in tree else []:
            seen[c][r] += goods.PARENT
    for _, c, d in texts:
        for r in runs(d) if c in tree else []:
            seen[c][r] += round(goods.LEARNED / math.sqrt(used[c]))
    general = sum(seen.values(), Counter())
    total = sum(general.values())

    def score(c):
        size = sum(seen[c].values())
        known = sum(math.log1p(seen[c][r] * total / (general[r] * goods.GENERAL)) for r in runs(text) if r in general)
        return known - len(runs(text)) * math.log1p(size / goods.GENERAL) + math.log(used[c] + goods.PRIOR)

    return sorted(tree, key=lambda c: (-round(score(c), 9), c))[:3]


def test_suggestions_equal_a_plain_computation(spark):
    codes, texts = made_up(spark)
    weights, stats = goods.learn(texts, codes)
    asked = ["COWS", "cow,goat", "boltz of steal", None, "  ", "12 %", "zzz", "animals"]
    table = spark.createDataFrame(list(enumerate(asked)), "text_id long, description string")
    want = {i: plain_best(codes.collect(), texts.collect(), t) for i, t in enumerate(asked)}
    for limit in (goods.PART_WEIGHTS, 20):  # whole, and in parts
        got = goods.suggest_codes(table, weights, stats, part_weights=limit).collect()
        assert {r.text_id: r.suggestions for r in got} == want
    assert want[0][0] == 2 and want[2][0] == 5


def test_no_codes_no_texts(spark):
    codes, texts = made_up(spark)
    none = goods.suggest_codes(texts, *goods.learn(texts, codes.limit(0)))
    assert {tuple(r.suggestions) for r in none.collect()} == {()} and none.count() == texts.count()
    assert goods.suggest_codes(texts.limit(0), *goods.learn(texts.limit(0), codes)).count() == 0


def test_half_of_the_held_out_texts_have_a_hit(spark, data_root, tmp_out):
    data_dir = f"{data_root}/sf0.1"
    result = code_suggestion_quality(spark, data_dir)
    rows = result.collect()
    texts = {r.text_id: r for r in load(spark, data_dir, "goods_texts").collect()}
    codes = {r.code_id for r in load(spark, data_dir, "tariff_codes").collect()}
    assert {r.text_id for r in rows} == {i for i in texts if i % 5 == 0} and len(rows) == len({r.text_id for r in rows})
    by_text = {}
    for r in rows:
        own = texts[r.text_id]
        assert r.code_id == own.code_id and set(r.suggestions) <= codes and len(set(r.suggestions)) == len(r.suggestions) <= 3
        assert r.hit_rank == (r.suggestions.index(r.code_id) + 1 if r.code_id in r.suggestions else None)
        text = own.description and own.description.translate({c: c + 32 for c in range(65, 91)})
        assert by_text.setdefault(text, r.suggestions) == r.suggestions
    assert sum(r.hit_rank is not None for r in rows) > 0.7 * len(rows)
    # Other labels on the held-out rows change no suggestion.
    moved = load(spark, data_dir, "goods_texts").withColumn("code_id", F.when(F.col("text_id") % 5 == 0, 1).otherwise(F.col("code_id")))
    moved.write.parquet(f"{tmp_out}/goods_texts.parquet")
    load(spark, data_dir, "tariff_codes").write.parquet(f"{tmp_out}/tariff_codes.parquet")
    again = {r.text_id: r.suggestions for r in code_suggestion_quality(spark, tmp_out).collect()}
    assert again == {r.text_id: r.suggestions for r in rows}
