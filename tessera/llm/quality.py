"""Quality rules: simple counts reject broken texts, and the rest are judged by how
much more likely their characters are in trusted text than in the corpus at large.

Both corpora are multinomials over hashed character trigrams. A text's score is the
mean log-likelihood ratio of its trigrams, and every text with a score under a fixed
threshold is rejected, so the same text always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import chosen_rows, code_points, inside, keep_texts, map_texts, slice_texts, sums, text_slices, trigram_buckets

BITS = 16
#: Trusted texts to learn from at most; their ids are broadcast.
TRUSTED_ROWS = 50_000
#: Counts that pull the ratio of a rare trigram towards 1.
PRIOR = 20.0
THRESHOLD = -0.35
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

SPACES = np.isin(np.arange(128), [9, 10, 11, 12, 13, 32])
SYMBOLS = np.isin(np.arange(128), [ord(c) for c in "#*$%&|<>"])

FIELDS = [
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("ratio", T.DoubleType()), T.StructField("kept", T.BooleanType()),
]


def fit(docs: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """Log ratio of each trigram bucket between trusted texts (``quality`` 1) and all texts.

    Counts cover every text; trusted texts are a bounded sample of the labelled ones.
    Without any trusted text all ratios are 0, and only the counts reject.
    """
    trusted = chosen_rows(labels.where("quality = 1"), "quality", trusted_rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left").select("text", "quality")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                codes, bounds = code_points(slice_texts(part))
                buckets = trigram_buckets(codes, BITS)
                good = np.repeat(part.column("quality").is_valid().to_numpy(zero_copy_only=False), np.diff(bounds))[: len(buckets)]
                whole = inside(bounds, len(buckets))
                total[0] += np.bincount(buckets[whole], minlength=1 << BITS)
                total[1] += np.bincount(buckets[whole & good], minlength=1 << BITS)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], names=["bucket", "n", "good"])

    counts = marked.mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    table = counts.toPandas()  # one row per bucket at most
    ratio = np.zeros(1 << BITS, np.float32)
    if table["good"].sum():
        expected = table["n"] * (table["good"].sum() / table["n"].sum())
        ratio[table["bucket"]] = np.log((table["good"] + PRIOR) / (expected + PRIOR))
    return ratio


def repeated_words(words: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """Per text: words inside a window of ``window`` words that occurs twice or more in it."""
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    out = np.zeros(len(words), np.int64)
    n = int(sizes.sum())
    if n < window:
        return out
    hashes = np.fromiter((hash(w) for text in words for w in text), np.int64, n).view(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(owner[: n - window + 1] == owner[window - 1 :])
    mixed = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[k : n - window + 1 + k]
        mixed ^= mixed >> np.uint64(29)
    keys = (mixed + owner[: len(mixed)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[inside]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    starts = inside[order[twice]]
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= np.ones(len(starts), np.int64)
    covered = np.cumsum(change[:n]) > 0
    return sums(covered, ends - sizes, ends)


def judge(texts: list[str], ratio: np.ndarray, threshold: float = THRESHOLD) -> list[np.ndarray]:
    """The columns of ``FIELDS`` for each text."""
    codes, bounds = code_points(texts)
    plain = np.minimum(codes, 127)
    space = SPACES[plain]
    starts, ends = bounds[:-1], bounds[1:]
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    lines = [[line for line in t.split("\n") if line.strip(" \t\r\x0b\x0c")] for t in texts]
    n_dup_lines = np.array([len(x) - len(set(x)) for x in lines], np.int64)
    n_repeat = repeated_words(words)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    score = sums(ratio[trigram_buckets(codes, BITS)], *(np.minimum(x, max(0, len(codes) - 2)) for x in (starts, np.maximum(starts, ends - 2))))
    score /= np.maximum(1, ends - starts - 2)
    return [n_words, sums(~space, starts, ends), sums(SYMBOLS[plain], starts, ends), n_dup_lines, n_repeat, failed, score, ~failed & (score >= threshold)]


def quality_scores(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict of every document, one row per input row.

    A NULL or empty text has no words and fails. An empty table gives no rows;
    repeated rows get equal verdicts; columns besides doc_id and text are ignored.
    """
    return map_texts(docs, ["doc_id"], lambda texts: judge(texts, ratio, threshold), FIELDS)


def keep_good(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose verdict is to keep them, with all their columns."""
    return keep_texts(docs, lambda texts: judge(texts, ratio, threshold)[-1])
