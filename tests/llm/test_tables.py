"""Near duplicates, shards, mixing, neighbours and language-model scores on small tables."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import xxhash

from tessera.llm import kneser_ney, mixing, neighbours, sharding, simhash
from tessera.llm.components import components


def documents(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", "own") for i, t in enumerate(texts)], "doc_id long, text string, source string, code string")


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def smallest_members(codes):
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            least = min(label[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3)
            changed, label[i] = changed or least < label[i], min(least, label[i])
    return label


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices(["ba", "Do", "ki", "lu", "me", "so", "ta"], k=300)) for _ in range(20)]
    texts = base + base[:5] + [t + " end" for t in base[:8]] + [None, "", "one", "one two", "ONE  two\n"]
    docs = documents(spark, texts)
    rows = sorted(simhash.near_duplicates(docs).collect())
    codes = [fingerprint(t) for t in texts]
    assert [int(r.fingerprint, 16) for r in rows] == codes and all(len(r.fingerprint) == 16 for r in rows)
    assert [r.component_id for r in rows] == smallest_members(codes)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(smallest_members(codes))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_split_without_losing_links(spark):
    rng = np.random.default_rng(6)
    codes = {int(c) for c in rng.integers(0, 2**40, 300)}
    codes |= {c ^ (1 << int(b)) ^ (1 << int(d)) for c in list(codes)[:150] for b, d in rng.integers(0, 63, (2, 2))}
    codes = sorted(codes)
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    roots = {r.node: r.root for r in components(simhash.near_links(table, len(codes), group=4)).collect()}
    label = smallest_members(codes)
    groups = Counter(label)
    for i, a in enumerate(codes):
        assert (groups[label[i]] == 1) == (a not in roots)
        if a in roots:
            assert roots[a] == codes[label[i]]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 501)], "u long, v long")
    assert {r.node: r.root for r in components(links).collect()} == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.fill_table(names, 4099), sharding.fill_table(names[:-1], 4099)
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * 4099
    docs = spark.createDataFrame([(i % 3000 if i else None, "own") for i in range(6000)], "doc_id long, shard string")
    placed = sharding.place(docs, names).collect()
    assert len(placed) == 6000 and len({(r.doc_id, r.shard) for r in placed}) == len({r.doc_id for r in placed})


def test_written_shards_hold_every_row_once(spark, tmp_out):
    names = ["a", "b", "c"]
    docs = spark.createDataFrame([(i % 500 if i else None, f"text {i}", "own") for i in range(900)], "doc_id long, text string, shard string")
    sharding.write_shards(docs, f"{tmp_out}/shards", names, rows_per_file=100)
    back = spark.read.parquet(f"{tmp_out}/shards")
    want = {r.doc_id: r.shard for r in sharding.place(docs, names).collect()}
    rows = back.collect()
    assert sorted(r.text for r in rows) == sorted(r.text for r in docs.collect())
    assert all(r.shard == want[r.doc_id] and r.own_shard == "own" for r in rows)
    assert sharding.place(docs.limit(0), names).count() == 0


def test_targets_share_everything_within_limits():
    got = mixing.targets({"a": 10, "b": 1000, None: 1000, "c": 0})
    assert got["a"] == 30 and got["c"] == 0 and math.isclose(sum(got.values()), 2010) and math.isclose(got["b"], got[None] * 2 / 5)


def test_budget_is_met_exactly_where_lengths_allow():
    rng = random.Random(7)
    for _ in range(60):
        lengths = {rng.randint(1, 40): rng.randint(1, 4) for _ in range(5)}
        reach = {0}
        for n, c in lengths.items():
            reach = {r + n * k for r in reach for k in range(c + 1)}
        budget = rng.randint(0, sum(n * c for n, c in lengths.items()))
        took = mixing.fill_budget(lengths, budget)
        assert all(0 <= took[n] <= lengths[n] for n in lengths)
        got = sum(n * c for n, c in took.items())
        assert got <= budget and budget - got <= max(lengths)
        if set(lengths) >= {1}:
            assert got == budget or took[1] == lengths[1]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(8)
    texts = [" ".join(["w"] * rng.randint(0, 30)) for _ in range(900)] + [None] * 5
    sources = [rng.choice(["a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and sorted(rows) == sorted(mixing.mix(docs).collect())
    assert all(r.taken == r.size * r.copies and r.copies <= 3 and r["size"] == len((texts[r.doc_id] or "").split()) for r in rows)
    taken = Counter()
    for r in rows:
        taken[sources[r.doc_id], r.target] += r.taken
    assert all(abs(t - n) <= 1 for (_, t), n in taken.items())
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert copies == {r.doc_id: r.copies for r in rows if r.copies}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.3 * rng.normal(size=16)).tolist() for i in range(1500)]
    vectors[40:80] = [vectors[40]] * 40  # copies: ties go to the smaller id
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, rank int")
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    exact, found = np.array(vectors, np.float32).astype(float), 0
    for q in range(0, 1500, 20):
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        scores = (exact * exact[q]).sum(axis=1)
        true = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        assert [r.rank for r in own] == list(range(1, 21)) and all(math.isclose(r.score, scores[r.vec_id], abs_tol=1e-9) for r in own)
        found += len(set(true) & {r.vec_id for r in own})
    assert {r.query_id for r in rows} == set(range(0, 1500, 20)) and found >= 0.9 * 20 * 75
    few = table.where("vec_id < 5")
    assert neighbours.nearest_neighbours(few, few).count() == 20
    assert neighbours.nearest_neighbours(few.limit(0), few).count() == 0


def test_visited_leaves_hold_nearly_all_neighbours():
    sample = np.random.default_rng(11).normal(size=(4000, 8))
    tree = neighbours.grow(sample, 20)
    visits = neighbours.calibrate(tree, sample, 20, neighbours.RECALL)
    leaf, found = tree.leaf_of(sample), []
    for q in np.linspace(0, 3999, neighbours.CALIBRATION).astype(int):
        true = [i for i in np.argsort(-(sample @ sample[q])) if i != q][:20]
        found.append(np.isin(leaf[true], list(itertools.islice(tree.visit(sample[q]), visits))).mean())
    assert np.mean(found) >= 0.97


def test_language_model_is_a_distribution_and_beats_unigrams(spark):
    rng = random.Random(10)
    follows = {w: rng.sample("abcdefgh", 3) for w in "abcdefgh"}

    def chain(n):
        words = [rng.choice("abcdefgh")]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    texts = [chain(40) for _ in range(200)]
    model = kneser_ney.fit(documents(spark, texts[:150]))
    assert model.tokens == 150 * 41 and model.words == 9
    rows = sorted(kneser_ney.lm_scores(documents(spark, texts[150:] + [None, "", "A b unseen"]), model).collect())
    assert all(r.score > r.base_score for r in rows[:50])
    assert rows[50].n_tokens == 1 and rows[50].score == rows[51].score and rows[52].n_known == 3
    words = model.numbers([b"a", *(c.encode() for c in "bcdefgh"), kneser_ney.END, b"unseen"])
    after = np.full(10, words[0])
    assert math.isclose((10 ** model.log_probability(words, after)).sum(), 1, abs_tol=1e-5)
    count = Counter(w for t in texts[:150] for w in [*t.split(), "\n"])
    base = sum(math.log10((count[w] + 0.1) / (model.tokens + 0.1 * 10)) for w in [*texts[150].split(), "\n"])
    assert math.isclose(rows[0].base_score, base)
    empty = kneser_ney.fit(documents(spark, texts).limit(0))
    assert all(np.isfinite(r.score) for r in kneser_ney.lm_scores(documents(spark, texts[:3]), empty).collect())


def test_language_model_uses_two_words_of_context(spark):
    # The word after "x" depends on the word before it.
    texts = ["a x b", "c x d"] * 50
    model = kneser_ney.fit(documents(spark, texts))
    right, wrong = sorted(kneser_ney.lm_scores(documents(spark, ["a x b", "a x d"]), model).collect())
    assert right.score > wrong.score + 1
    words = model.numbers([b"a", b"b", b"c", b"d", b"x", kneser_ney.END, b"unseen"])
    for first in words:
        for second in words:
            held = model.log_probability(words, np.full(7, second), np.full(7, first))
            assert math.isclose((10**held).sum(), 1, abs_tol=1e-5)
    pairs = kneser_ney.fit(documents(spark, texts), order=2)
    right, wrong = sorted(kneser_ney.lm_scores(documents(spark, ["a x b", "a x d"]), pairs).collect())
    assert math.isclose(right.score, wrong.score)


def kneser_ney_scores(texts, scored):
    """Scores by the textbook definition with dictionaries: trigrams by their counts, shorter runs by distinct words before them."""

    def runs(text):
        words = ["", "", *text.lower().split(), "\n"]
        return list(zip(words, words[1:], words[2:]))

    counts = {3: Counter(run for t in texts for run in runs(t))}
    for n in (2, 1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])
    words = len({run[-1] for run in counts[3]})
    less, after = {}, {}
    for n, count in counts.items():
        less[n] = kneser_ney.discounts(np.bincount([min(c, 5) for c in count.values()], minlength=6)[1:5])
        after[n] = {}
        for run, c in count.items():
            after[n].setdefault(run[:-1], []).append(c)

    def probability(run):
        n = len(run)
        lower = probability(run[1:]) if n > 1 else 1 / (words + 1)
        known = after[n].get(run[:-1])
        if not known:
            return lower
        c = counts[n][run]
        left = sum(less[n][min(k, 3)] for k in known)
        return (max(c - less[n][min(c, 3)], 0) + left * lower) / sum(known)

    return [sum(math.log10(probability(run)) for run in runs(t)) for t in scored]


def test_language_model_equals_its_definition(spark):
    rng = random.Random(11)
    names = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(names, weights, k=rng.randrange(60))) for _ in range(400)] + ["w0 w1 w2 " * 400, "W5"] * 2
    scored = texts[:40] + ["w0 w1 never w2 w0", "never seen", "", " ".join(names)]
    held = sorted(kneser_ney.lm_scores(documents(spark, scored), kneser_ney.fit(documents(spark, texts))).collect())
    assert np.allclose([r.score for r in held], kneser_ney_scores(texts, scored), rtol=1e-5)


def test_runs_are_counted_alike_however_large_their_numbers():
    rng = np.random.default_rng(12)
    small = rng.integers(0, 6, (3, 500))
    for factor in (1, 1 << 21, 1 << 33):
        runs, counts = kneser_ney._summed(small * factor)
        expected = sorted(Counter(zip(*(small * factor).tolist())).items())
        assert list(zip(*runs.tolist())) == [run for run, _ in expected] and counts.tolist() == [n for _, n in expected]
        again, doubled = kneser_ney._summed(np.concatenate([runs, runs], axis=1), np.concatenate([counts, counts]))
        assert (again == runs).all() and (doubled == 2 * counts).all()


def test_runs_of_large_vocabularies_are_summed():
    rng = np.random.default_rng(2)
    for highest in (40, 3_000_000, 2**40):
        words = rng.integers(0, highest, 200)
        if highest == 3_000_000:
            words = np.tile(words, 8_000)
        runs, counts = np.stack([np.roll(words, 2), np.roll(words, 1), words]), rng.integers(1, 9, len(words))
        for given in (None, counts):
            want = Counter()
            for run, n in zip(map(tuple, runs.T.tolist()), counts.tolist() if given is not None else [1] * len(words)):
                want[run] += n
            found, sums = kneser_ney._summed(runs, given)
            assert list(zip(map(tuple, found.T.tolist()), sums.tolist())) == sorted(want.items())
