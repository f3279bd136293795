"""Near duplicates by shingle sets against comparing every pair."""

import random

from tessera.llm import minhash


def shingles(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(texts):
    """The smallest text number that links reach, for each text."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    for _ in range(len(texts)):
        before = label[:]
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
        if before == label:
            return sets, label


def made_up_texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=150)
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 4, 5, 9, 20, 40):  # copies on both sides of the threshold
            copy = base[:]
            for at in rng.sample(range(150), edits):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    long_one = " ".join(rng.choices(words, k=30_000))
    return texts + [None, "", " \n\t", "one", "ONE ", "one two", "a b c d e", "A  b c\nd e", "a b", "É", "é", long_one, long_one + " end"]


def test_components_equal_comparing_every_pair(spark, monkeypatch):
    texts = made_up_texts()
    sets, label = plain(texts)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    for block in (4096, 3):  # with 3, every group is cut into blocks
        monkeypatch.setattr(minhash, "BLOCK", block)
        rows = sorted(minhash.near_duplicates(docs.repartition(4)).collect())
        assert [tuple(r) for r in rows] == [(i, len(sets[i]), label[i], label[i] == i) for i in range(len(texts))]


def test_sketches_tell_high_similarities_apart():
    most = minhash._most_differing(0.85)
    rng = random.Random(9)
    words = [str(rng.random()) for _ in range(2000)]
    differing = {}
    for new in (0, 20, 60, 400, 900):
        a, b = minhash.signatures([" ".join(words[:1000]), " ".join(words[new : 1000 + new])])[2].to_pylist()
        differing[new] = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    assert differing[0] == 0 and differing[20] < differing[60] < most < differing[400] < differing[900]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(4, text), (4, text), (2, text), (None, text), (9, None), (9, None)], "doc_id long, text string")
    rows = minhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False), (9, 9, True), (9, 9, True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
