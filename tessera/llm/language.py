"""Language identification for texts that may mix languages.

Each language is a multinomial over hashed letter trigrams. A text is cut into short
spans; expectation-maximisation estimates which share of the spans each language wrote,
and a penalty per language decides how many languages the text really holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import code_points, inside, map_texts, slice_texts, sums, text_slices, trigram_buckets

BITS = 16
SPAN = 32
PRIOR = 0.5
STEPS = 8

FIELDS = [
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("languages", T.ArrayType(T.StringType())), T.StructField("shares", T.ArrayType(T.DoubleType())),
]


@dataclass
class LanguageModel:
    names: list[str]
    log_p: np.ndarray  # bucket x language


@functools.cache
def letters() -> np.ndarray:
    """Each code point itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets over the lower-cased letters, the bounds of each text, and
    the number of letters in each."""
    codes, bounds = code_points([t.lower() for t in texts])
    codes = letters()[codes]
    return trigram_buckets(codes, BITS), bounds, sums(codes != 32, bounds[:-1], bounds[1:])


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the texts and non-NULL ``lang`` of all given rows."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                buckets, bounds, _ = letter_trigrams(slice_texts(part))
                langs, whole = np.array(part.column("lang").to_pylist(), object), inside(bounds, len(buckets))
                for lang in set(langs):
                    own = np.repeat(langs == lang, np.diff(bounds))[: len(buckets)] & whole
                    total.setdefault(lang, np.zeros(1 << BITS, np.int64))
                    total[lang] += np.bincount(buckets[own], minlength=1 << BITS)
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["lang", "bucket", "n"])

    table = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(table["lang"]))
    counts = np.full((1 << BITS, len(names)), PRIOR)
    np.add.at(counts, (table["bucket"].to_numpy(int), np.searchsorted(names, table["lang"].to_numpy(str)) if names else []), table["n"].to_numpy(float))
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def mixture(likelihood: np.ndarray, owner: np.ndarray, allowed: np.ndarray, n_spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in every text, and its log-likelihood.

    ``likelihood``: span x language, scaled so that the best is 1; ``owner``: the text of
    each span, ascending; ``allowed``: text x language.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    starts = np.searchsorted(owner, np.arange(len(n_spans)))
    ends = starts + n_spans
    for step in range(STEPS + 1):
        joint = shares[owner] * likelihood
        total = joint.sum(axis=1) + 1e-300
        if step == STEPS:
            return shares, sums(np.log(total), starts, ends)
        shares = sums(joint / total[:, None], starts, ends) / np.maximum(1, n_spans)[:, None]


def identify(texts: list[str], model: LanguageModel) -> list:
    """The columns of ``FIELDS`` for each text."""
    buckets, bounds, n_letters = letter_trigrams(texts)
    n, k = len(texts), len(model.names)
    known = (n_letters > 0) & (k > 0)
    shares, chosen = np.zeros((n, k)), np.zeros((n, k), bool)
    if known.any():
        n_spans = np.maximum(1, np.diff(bounds) // SPAN)
        owner = np.repeat(np.arange(n), n_spans)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_spans) - n_spans, n_spans)
        last = len(buckets)
        starts = np.minimum(bounds[owner] + nth * SPAN, last)
        ends = np.minimum(np.where(nth + 1 == n_spans[owner], bounds[owner + 1] - 2, starts + SPAN), last)
        log_p = np.stack([sums(model.log_p[buckets, j], starts, ends) for j in range(k)], axis=1)
        top = log_p.max(axis=1, keepdims=True)
        likelihood = np.exp(np.maximum(log_p - top, -60))
        every = np.ones((n, k))
        full, _ = mixture(likelihood, owner, every, n_spans)
        rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        best, growing = np.full(n, -np.inf), np.ones(n, bool)
        for size in range(1, k + 1):  # the languages with the largest shares, one more each time
            allowed = rank < size
            found, fit_of = mixture(likelihood, owner, allowed, n_spans)
            penalised = fit_of - (size - 1) * (1 + np.log(np.maximum(2, n_spans)))
            growing &= penalised > best  # each text stops by itself
            if not growing.any():
                break
            best[growing], shares[growing], chosen[growing] = penalised[growing], found[growing], allowed[growing]
    first = shares.argmax(axis=1) if k else np.zeros(n, int)
    order = [sorted(np.flatnonzero(chosen[i]), key=lambda j, i=i: -shares[i, j]) if known[i] else [] for i in range(n)]
    return [
        [model.names[first[i]] if known[i] else "und" for i in range(n)],
        np.where(known, shares.max(axis=1), 0).clip(0, 1) if k else np.zeros(n),
        pa.array([[model.names[j] for j in js] for js in order], pa.list_(pa.string())),
        pa.array([[float(shares[i, j]) for j in js] for i, js in enumerate(order)], pa.list_(pa.float64())),
    ]


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language, its share, and all languages found with their shares, per row.

    A text that is NULL or has no letter is ``und`` with score 0. Repeated rows get
    equal results; columns besides doc_id and text are ignored.
    """
    return map_texts(docs, ["doc_id"], lambda texts: identify(texts, model), FIELDS)
