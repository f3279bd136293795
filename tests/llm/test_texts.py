"""Toxicity, languages, quality, pseudonyms and byte pairs on small made-up texts."""

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from tessera.llm import byte_pairs, language, pseudonyms, quality, toxicity
from tessera.llm.texts import trigram_buckets

ODD = [None, "", " \n\t ", "x", "word " * 3000, "a b あい"]


def table(spark, texts, schema="doc_id long, text string, score string, ids string", start=0):
    """Rows with two more columns whose names clash with those of results."""
    return spark.createDataFrame([(start + i, t, "own", "own") for i, t in enumerate(texts)], schema)


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(1)
    plain = ["ba", "do", "ki", "lu", "me", "so"]
    # Made-up insults: the stem "grobvik" marks toxic texts.
    toxic = [made_up(rng, plain, 30) + " grobvik" + rng.choice(plain) + " " + made_up(rng, plain, 9) for _ in range(60)]
    clean = [made_up(rng, plain, 40) for _ in range(200)]
    docs = table(spark, toxic + clean)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(260) if i % 4], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = toxicity.toxicity_scores(docs, model).collect()
    assert all((r.score >= 0.3) == (r.doc_id < 60) for r in rows)
    odd = toxicity.toxicity_scores(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score < 0.3 for r in odd)
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_grammar_weighs_context():
    score = lambda text: toxicity.Matcher({"idiot": 2.0}).score(text)[0]
    assert score("you are an idiot.") > score("an idiot.") > score("that is not an idiot.") > 0
    assert score("he said an idiot.") < score("an idiot.")
    assert score("i will kill you") > score("i will kill time") == 0
    assert score("i will kill you") > score("he said i will kill you") > score("he said i will not kill you") > 0


def test_neighbouring_clauses_count_once():
    score = toxicity.Matcher({"idiot": 2.0, "moron": 3.0}).score
    parts = ["you idiot.", " moron.", " not an idiot!", " a moron"]
    assert score("".join(parts)) == (sum(score(p)[0] for p in parts), 4)


def test_languages_and_mixtures(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "eit"], "cc": ["oux", "elle", "ais"]}
    rows = [(i, made_up(rng, kinds[k], 60), k) for i, k in enumerate(["aa", "bb", "cc"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id >= 15"))
    assert all(r.lang_pred == rows[r.doc_id][2] for r in language.languages(docs, model).collect())
    both = [made_up(rng, kinds["aa"], 200) + " " + made_up(rng, kinds["bb"], 100), "123 ...", None, ""]
    got = language.languages(table(spark, both), model).orderBy("doc_id").collect()
    assert sorted(got[0].languages) == ["aa", "bb"] and abs(sum(got[0].shares) - 1) < 1e-6
    assert [(r.lang_pred, r.score) for r in got[1:]] == [("und", 0.0)] * 3
    none = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.languages(docs, none).collect()} == {"und"}


def test_models_and_languages_do_not_depend_on_neighbouring_texts(spark):
    rng = random.Random(5)
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "eit"], "cc": ["oux", "elle", "ais"]}
    parts = lambda k, n: made_up(rng, kinds[k], n)
    rows = [(i, parts(k, 50), k, "own", 1) for i, k in enumerate(["aa", "bb", "cc"] * 10)]
    tie = "".join(a + b for a, b in zip("katomi" * 20, "kimota" * 20))  # as much one language as the other
    rows += [(100 + i, t, None, "own", 0) for i, t in enumerate([tie, parts("aa", 90) + parts("bb", 90) + parts("cc", 40), "x", "", "ab", parts("bb", 30) + parts("cc", 200)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, quality int")
    ways = [docs.repartition(1).sortWithinPartitions("doc_id"), docs.repartition(7), docs.repartition(2).sortWithinPartitions(docs["doc_id"].desc())]
    models = [language.fit(d) for d in ways]
    assert all((m.log_p == models[0].log_p).all() for m in models)
    assert len({tuple(sorted(map(repr, language.languages(d, models[0]).collect()))) for d in ways}) == 1
    ratios = [quality.fit(d, docs.select("doc_id", "quality")) for d in ways]
    assert all((r == ratios[0]).all() for r in ratios) and ratios[0].any()
    assert len({tuple(sorted(map(repr, quality.quality_scores(d, ratios[0]).collect()))) for d in ways}) == 1


def test_the_ratio_is_that_of_counted_trigrams(spark):
    texts = ["abcabc", "abcd", "zz", "", None, "abx"]
    ratio = quality.fit(table(spark, texts), spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    grams = lambda t: [t[i : i + 3] for i in range(len(t or "") - 2)]
    every, good = [g for t in texts for g in grams(t)], grams(texts[0])
    own = lambda g: ratio[trigram_buckets(np.array([ord(c) for c in g], np.uint32), quality.BITS)[0]]
    for g in set(every):
        expected = every.count(g) * len(good) / len(every)
        assert abs(own(g) - np.log((good.count(g) + quality.PRIOR) / (expected + quality.PRIOR))) < 1e-6
    assert np.count_nonzero(ratio) <= len(set(every))


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)
    good = [made_up(rng, ["ba", "do", "ki", "lu"], 60) for _ in range(80)]
    bad = [" | ".join(x.upper() + "%%%" for x in made_up(rng, ["ba", "do", "ki", "lu"], 60).split()) for _ in range(30)]
    repeated = ["a b c d e f g h i\na b c d e f g h i\n\n x", "same words " * 20]
    docs = table(spark, good + bad + repeated + [t for t in ODD if t != ODD[4]])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 80, 2)], "doc_id long, quality int")
    ratio = quality.fit(docs, labels)
    rows = {r.doc_id: r for r in quality.quality_scores(docs, ratio).collect()}
    for r in docs.collect():
        got = rows[r.doc_id]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == brute_counts(r.text)
        assert got.base_failed == (got.n_words < 20 or 100 * got.n_repeat_words > 30 * got.n_words)
        assert got.kept == (r.doc_id < 80)
    kept = quality.keep_good(docs, ratio)
    assert kept.columns == docs.columns and kept.count() == 80


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up numbers and addresses.
    values = ["4111 1111 1111 1111", "5500000000000004", "1234567812345670", "2001-02-28", "24/12/1999", "10.20.30.40", "+1 (017) 555-7713", "078-05-1120", "jo.doe@mail.example.com", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"]
    texts = [f"é {v}, and {v}." for v in values] + [None, "", "version 2.0 of 2001 costs 15"]
    done = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert done[-3:] == texts[-3:]
    for value, text in zip(values, done):
        first, second = re.fullmatch(r"é (.*), and (.*)\.", text).groups()
        assert first == second != value
        if "." not in value or "@" in value:
            assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", first)).split("@")[0] == re.sub("[0-9]", "9", re.sub("[a-z]", "a", value)).split("@")[0]
    assert [luhn(re.fullmatch(r"é (.*), and .*", t)[1]) for t in done[:3]] == [True, True, True]
    other = pseudonyms.pseudonymise(table(spark, texts), "other key").orderBy("doc_id").collect()
    assert all(a != b.text for a, b in zip(done[:10], other))


def test_only_valid_card_numbers_are_replaced(spark):
    # Made-up numbers: a time, an order and groups that fail the checksum, then a card among other groups.
    kept = ["at 1700000000123 ms", "order 1234567812345678", "1234 5678 1234 5678", "1990 1991 1992 1993 1994 " * 3000]
    mixed = ["in 2024 4111 1111 1111 1111 2025", "4111-1111-1111-1111-20245"]
    assert not any(luhn(re.sub("[^0-9]", "", t)) for t in kept[:3])
    done = [r.text for r in pseudonyms.pseudonymise(table(spark, kept + mixed), "key").orderBy("doc_id").collect()]
    assert done[:3] == kept[:3] and len(done[3]) == len(kept[3])
    card = re.fullmatch("in 2024 ([0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}) 2025", done[4])[1]
    assert luhn(card.replace(" ", "")) and card != "4111 1111 1111 1111"
    assert done[5] == card.replace(" ", "-") + "-20245" or luhn(done[5][:19].replace("-", "")) and done[5][:19] != mixed[1][:19]


def test_one_number_has_one_pseudonym_in_any_grouping(spark):
    # Made-up numbers.
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"]
    phones = ["+1 (017) 555-7713", "+1 017 555 7713", "+10175557713"]
    amex = ["3782 822463 10005", "3782-822463-10005", "378282246310005"]
    dates = ["2020-12-25", "25/12/2020", "12/25/2020"]
    secret = "0123456789abcdef" * 20
    kept = ["31/02/2020", "2021-13-01", "666-12-3456", "123-00-4567"]
    texts = cards + phones + amex + dates + [secret, "123-45-6789", "665-01-0001", "899-99-9999"] + kept
    done = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    digits = lambda t: re.sub("[^0-9]", "", t)
    shape = lambda t: re.sub("[0-9]", "9", t)
    for group in (slice(0, 3), slice(3, 6), slice(6, 9)):
        assert len({digits(t) for t in done[group]}) == 1 and digits(done[group][0]) != digits(texts[group][0])
    assert [shape(t) for t in done[:12]] == [shape(t) for t in texts[:12]] and luhn(done[0]) and luhn(done[6])
    year, month, day = done[9].split("-")
    assert done[10] == f"{day}/{month}/{year}" and done[11] == f"{month}/{day}/{year}"
    assert done[12] != secret and re.fullmatch("[0-9a-f]{320}", done[12])
    assert all(re.fullmatch("(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", t) for t in done[13:16]) and not set(done[13:16]) & set(texts)
    assert done[16:] == kept


def test_empty_tables_give_no_rows(spark, rank_file):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert language.languages(none, language.fit(none)).count() == 0
    assert quality.quality_scores(none, quality.fit(none, none)).count() == 0
    assert pseudonyms.pseudonymise(none, "key").count() == byte_pairs.encode_texts(none, rank_file).count() == 0


def test_address_permutation_has_no_collisions(spark):
    rows = [f"10.0.{i // 256}.{i % 256}" for i in range(3000)]
    assert pseudonyms.pseudonymise(table(spark, rows), "key").select("text").distinct().count() == 3000


@pytest.fixture(scope="module")
def rank_file():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_pairs_equal_tiktoken_and_decode(spark, rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    alphabets = ["ab", "the ", "01 .", "éèê ç", "\n\t  x", "中文 字", "😀👍a", "'s "]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.choice([3, 20, 200]))) for _ in range(3000)] + ODD + ["a" * 100_000]
    encoded = byte_pairs.encode_texts(table(spark, texts), rank_file)
    rows = encoded.select("doc_id", "ids", byte_pairs.decoded(encoded["ids"], rank_file).alias("back")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text) and bytes(r.back) == text.encode()
