"""Interpolated modified Kneser-Ney n-gram model, counted by Spark.

The model is a set of sorted hash arrays in the shared folder, one file per bucket.
Workers map the files into memory and search them, so the model may be larger than
their memory. Tokens are lower-cased words and one end per text.

Counting first numbers the words by their places in the sorted arrays. Then it counts
the longest runs of words, dealt out by the last word but one. So a bucket knows all
that follows a context, and passes on how many words precede each shorter run, which are
the counts of the next lower order. Very frequent words are dealt out by another word of
the run instead, so no bucket gets all of them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import map_texts, slice_texts, staged, text_slices
from tessera.session import scratch_path

START, END = b"", b"\n"  # neither can be a word
#: Tokens that a task gathers before it passes their counts on.
GATHERED = 4_000_000
FREQUENT = 256
ADDED = 0.1
#: Words of the longest runs counted.
ORDER = 3


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array to the shared folder; a repeated task replaces the file with an equal one."""
    parts = urlsplit(folder)
    if parts.scheme in ("", "file"):
        os.makedirs(parts.path, exist_ok=True)
        made = f"{parts.path}/.{name}-{uuid.uuid4().hex}.npy"
        np.save(made, values)
        os.replace(made, f"{parts.path}/{name}.npy")
        return
    store, path = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{name}.npy") as out:
        np.save(out, values)


_FETCHED: dict[str, str] = {}


def map_array(folder: str, name: str) -> np.ndarray:
    """An array of the shared folder, mapped into memory; from a store without local
    paths it is copied to the worker's disk first."""
    parts = urlsplit(folder)
    path = f"{parts.path}/{name}.npy"
    if parts.scheme not in ("", "file"):
        uri = f"{folder}/{name}.npy"
        if uri not in _FETCHED:
            store, remote = pa.fs.FileSystem.from_uri(uri)
            with store.open_input_stream(remote) as source, tempfile.NamedTemporaryFile(suffix=".npy", delete=False) as out:
                while block := source.read(1 << 24):
                    out.write(block)
            _FETCHED[uri] = out.name
        path = _FETCHED[uri]
    return np.load(path, mmap_mode="r")


def _tokens(text: str) -> list[bytes]:
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of pairs of word numbers."""
    x = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b.astype(np.uint64)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _keys(grams: np.ndarray) -> np.ndarray:
    """Hash of each run of two or more words; ``grams`` has a row per place in the run."""
    return reduce(_mixed, grams)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the positions that belong to it."""
    if len(buckets) and buckets.max() < 1 << 15:
        buckets = buckets.astype(np.int16)  # sorts much faster
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    for bucket, at in zip(found.tolist(), np.split(order, starts[1:])):
        yield bucket, at


def _packed(values: np.ndarray) -> bytes:
    """The values compressed: all their lowest bytes first, the highest, mostly equal ones last."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(packed: pa.Scalar, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _steps(ascending: np.ndarray) -> np.ndarray:
    """The first value and the steps to the next ones, which compress better; ``cumsum`` undoes it."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def _save_counts(folder: str, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Sorted hashes with a row of counts each, the largest first.

    The highest bits of a hash lead to the short stretch where it stands, and the next 32
    bits are stored. Counts take a byte; rows with counts from 255 stand in a second array.
    """
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    bits = max(1, (len(keys) // 16).bit_length())
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    small = np.minimum(counts, 255).astype(np.uint8).tobytes()
    parts = [np.array([bits, counts.shape[1]]), starts, keys << np.uint64(bits) >> np.uint64(32), np.frombuffer(small + bytes(-len(small) % 4), np.uint32)]
    save_array(folder, name, np.concatenate([p.astype(np.uint32) for p in parts]))
    many = np.flatnonzero(counts[:, 0] >= 255)
    large = np.empty(len(many), [("key", np.uint64), ("counts", np.int64, counts.shape[1:])])
    large["key"], large["counts"] = keys[many], counts[many]
    save_array(folder, f"{name}-large", large)


def _saved_counts(folder: str, name: str, keys: np.ndarray) -> np.ndarray:
    """The row of counts of each hash, zeros for those that are not there."""
    held = np.asarray(map_array(folder, name))
    bits, width = held[:2].tolist()
    starts, held = held[2 : 3 + (1 << bits)], held[3 + (1 << bits) :]
    size = int(starts[-1])
    if not size:
        return np.zeros((len(keys), width), np.int64)
    known, counts = held[:size], held[size:].view(np.uint8)[: size * width].reshape(size, width)
    stretch, low = (keys >> np.uint64(64 - bits)).astype(np.int64), (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    at, last = starts[stretch].astype(np.int64), starts[stretch + 1].astype(np.int64)
    for power in reversed(range(int((last - at).max(initial=0)).bit_length())):
        further = at + (1 << power)
        at = np.where((further <= last) & (known[np.minimum(further, size) - 1] < low), further, at)
    place = np.minimum(at, size - 1)
    out = np.where(((at < last) & (known[place] == low))[:, None], counts[place], 0).astype(np.int64)
    if (many := np.flatnonzero(out[:, 0] == 255)).size:
        large = map_array(folder, f"{name}-large")
        place = np.minimum(np.searchsorted(large["key"], keys[many]), len(large) - 1)
        out[many] = np.where((large["key"][place] == keys[many])[:, None], large["counts"][place], 0)
    return out


@dataclass
class KneserNey:
    """Where the arrays lie, and the numbers that hold for the whole model."""

    folder: str
    bits: int
    order: int = ORDER
    #: Buckets of longer runs, as many as the tokens need.
    parts: int = 1
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    tokens: int = 0
    words: int = 0
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    #: By the length of the runs: their discounts, and the buckets that hold any.
    discounts: dict[int, np.ndarray] = field(default_factory=dict)
    held: dict[int, frozenset[int]] = field(default_factory=dict)
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pairs: int = 0
    reserve: float = 0.0

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 if it is unknown."""
        hashes = _hashes(words)
        out = np.full(len(words), -1, np.int64)
        for bucket, at in _by_bucket(self.bucket(hashes)):
            if self.offsets[bucket + 1] > self.offsets[bucket]:
                known = map_array(self.folder, f"words-{bucket}")
                place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                out[at] = np.where(known[place] == hashes[at], self.offsets[bucket] + place, -1)
        return out

    def of_words(self, numbers: np.ndarray, name: str) -> np.ndarray:
        """A value per word number from the arrays ``name``; 0 for unknown words."""
        out = np.zeros(len(numbers))
        for bucket, at in _by_bucket(np.searchsorted(self.offsets, numbers, "right") - 1):
            if bucket >= 0:
                out[at] = map_array(self.folder, f"{name}-{bucket}")[numbers[at] - self.offsets[bucket]]
        return out

    def gram_bucket(self, grams: np.ndarray) -> np.ndarray:
        own = grams[-2] * self.parts // max(1, int(self.offsets[-1]))
        other = grams[0] if len(grams) > 2 else grams[1]
        return np.where(np.isin(grams[-2], self.frequent), other % self.parts, own)

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        out, keys = np.zeros(pairs.shape[1], np.int64), _keys(pairs)
        for bucket, at in _by_bucket(self.gram_bucket(pairs)):
            if bucket in self.held[2]:
                out[at] = _saved_counts(self.folder, f"grams-2-{bucket}", keys[at])[:, 0]
        return out

    def pair_probability(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        follows = self.of_words(words, "follows").astype(np.int64)
        lower = np.maximum(follows - self.word_discounts[np.minimum(follows, 3)], 0) / max(1, self.pairs) + self.reserve / (self.words + 1)
        total = self.of_words(before, "total")
        known = np.flatnonzero((words >= 0) & (before >= 0) & (total > 0))
        count = np.zeros(len(words), np.int64)
        count[known] = self.pair_counts(np.stack([before[known], words[known]]))
        own = np.maximum(count - self.discounts[2][np.minimum(count, 3)], 0) / np.maximum(total, 1)
        return own + np.where(total > 0, self.of_words(before, "backoff"), 1) * lower

    def gram_probability(self, grams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability of the last word after all others of its run, from ``lower``, that after all but the first."""
        n, out = len(grams), lower.copy()
        known = np.flatnonzero((grams[:-1] >= 0).all(axis=0))
        grams = grams[:, known]
        contexts = _keys(grams[:-1])
        for bucket, at in _by_bucket(self.gram_bucket(grams)):
            if bucket not in self.held[n]:
                continue
            followed = np.zeros((len(at), 4), np.int64)
            followed[:, :2] = _saved_counts(self.folder, f"singles-{n}-{bucket}", contexts[at])
            others = np.flatnonzero(followed[:, 0] == 0)
            followed[others] = _saved_counts(self.folder, f"followed-{n}-{bucket}", contexts[at[others]])
            seen = followed[:, 0] > 0
            at, total, left = at[seen], followed[seen, 0], followed[seen, 1:] @ self.discounts[n][1:] / followed[seen, 0]
            count = _saved_counts(self.folder, f"grams-{n}-{bucket}", _mixed(contexts[at], grams[-1, at]))[:, 0]
            out[known[at]] = np.maximum(count - self.discounts[n][np.minimum(count, 3)], 0) / total + left * lower[known[at]]
        return out

    def log_probability(self, words: np.ndarray, before: np.ndarray, *earlier: np.ndarray) -> np.ndarray:
        """log10 of the model's probability of each word number after another one and,
        the nearest first, those ``earlier`` than that."""
        pairs, place = _distinct(before, words)
        out, grams = self.pair_probability(pairs[1], pairs[0])[place], np.stack([before, words])
        for first in earlier:
            grams = np.concatenate([first[None], grams])
            out = self.gram_probability(grams, out)
        return np.log10(out)


def discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, from how many items occur 1, 2, 3 and 4 times."""
    if not n[:4].all():
        return np.array([0, 0.5, 0.75, 0.9])  # too few counts to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


def _count_words(docs: DataFrame, model: KneserNey) -> None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def passed_on() -> Iterator[pa.RecordBatch]:
            hashes, counts = _hashes(list(seen)), np.fromiter(seen.values(), np.int64, len(seen))
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order]
            for bucket, at in _by_bucket(model.bucket(hashes)):
                columns = [bucket, _packed(_steps(hashes[at])), _packed(counts[at])]
                yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=["bucket", "hashes", "counts"])
            seen.clear()

        for batch in batches:
            for part in text_slices(batch):
                seen[START] += 0
                for text in slice_texts(part):
                    seen.update(_tokens(text))
                if len(seen) > GATHERED // 4:
                    yield from passed_on()
        if seen:
            yield from passed_on()

    def save(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        steps = [_unpacked(x, np.uint64) for x in table.column("hashes")]
        hashes, place = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in steps]), return_inverse=True)
        counts = np.zeros(len(hashes), np.int64)
        np.add.at(counts, place, np.concatenate([_unpacked(x, np.int64) for x in table.column("counts")]))
        save_array(model.folder, f"words-{bucket}", hashes)
        save_array(model.folder, f"count-{bucket}", counts)
        top = np.argsort(-counts, kind="stable")[:FREQUENT]
        return pa.table({"bucket": [bucket], "n": [len(hashes)], "words": [int((counts > 0).sum())], "tokens": [int(counts.sum())], "top": [top.tolist()], "often": [counts[top].tolist()]})

    rows = (
        docs.select("text").mapInArrow(count, "bucket long, hashes binary, counts binary").groupBy("bucket")
        .applyInArrow(save, "bucket long, n long, words long, tokens long, top array<long>, often array<long>").collect()
    )
    sizes = np.zeros((1 << model.bits) + 1, np.int64)
    for r in rows:
        sizes[r.bucket + 1] = r.n
    model.offsets = np.cumsum(sizes)
    model.words, model.tokens = sum(r.words for r in rows), sum(r.tokens for r in rows)
    model.parts = max(1 << model.bits, -(-model.tokens // GATHERED))
    least = model.tokens / (8 * model.parts)  # fewer than 8 words per bucket occur this often
    model.frequent = np.array([model.offsets[r.bucket] + t for r in rows for t, n in zip(r.top, r.often) if n > least], np.int64)


def _stream(texts: list[str], model: KneserNey) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all tokens in the last row, those of the tokens before them in the rows above; the tokens
    of each text; the numbers of the distinct words, and each token's place among them."""
    tokens = [_tokens(t) for t in texts]
    sizes = np.array([len(t) for t in tokens], np.int64)
    index: dict[bytes, int] = defaultdict(lambda: len(index), {START: 0})  # a new word gets the next place
    places = np.fromiter(map(index.__getitem__, chain.from_iterable(tokens)), np.int64, int(sizes.sum()))
    known = model.numbers(list(index))
    grams = np.full((model.order, len(places)), known[0])
    grams[-1] = known[places]
    starts = np.cumsum(sizes) - sizes
    for row in range(model.order - 2, -1, -1):
        grams[row, 1:] = grams[row + 1, :-1]
        grams[row, starts] = known[0]
    return grams, sizes, known, places


COUNTS = "bucket long, heads binary, runs binary, others binary, counts binary"


def _count_grams(docs: DataFrame, model: KneserNey) -> None:
    kind = np.uint32 if model.offsets[-1] < 1 << 32 else np.uint64
    names = [c.split()[0] for c in COUNTS.split(", ")]

    def passed_on(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        for bucket, at in _by_bucket(model.gram_bucket(grams)):
            heads, starts = np.unique(grams[0, at], return_index=True)
            columns = [_steps(heads.astype(kind)), np.diff(starts, append=len(at)).astype(np.uint32), grams[1:, at].astype(kind).ravel(), counts[at].astype(np.uint32)]
            yield bucket, *map(_packed, columns)

    def received(table: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = [], []
        for steps, runs, others, count in zip(*(table.column(name) for name in names[1:])):
            heads = np.repeat(np.cumsum(_unpacked(steps, kind), dtype=np.int64), _unpacked(runs, np.uint32))
            grams.append(np.concatenate([heads[None], _unpacked(others, kind).reshape(n - 1, -1)]))
            counts.append(_unpacked(count, np.uint32))
        return _summed(np.concatenate(grams, axis=1), np.concatenate(counts).astype(np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def all_held() -> Iterator[pa.RecordBatch]:
            grams = np.concatenate(held, axis=1)
            held.clear()
            for row in passed_on(*_summed(grams)):
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=names)

        for batch in batches:
            for part in text_slices(batch):
                held.append(_stream(slice_texts(part), model)[0])
                if sum(h.shape[1] for h in held) > GATHERED:
                    yield from all_held()
        if held:
            yield from all_held()

    def occurring(bucket: int, counts: np.ndarray) -> np.ndarray:
        """The bucket, and how many runs in it occur 0, 1, ... and at least 5 times."""
        return np.array([bucket, *np.bincount(np.minimum(counts, 5), minlength=6)])

    def save_longer(n: int) -> Callable[[pa.Table], pa.Table]:
        def save(table: pa.Table) -> pa.Table:
            bucket = table.column("bucket")[0].as_py()
            if bucket < 0:
                return table  # what longer runs have told
            grams, counts = received(table, n)
            contexts = _keys(grams[:-1])
            _save_counts(model.folder, f"grams-{n}-{bucket}", _mixed(contexts, grams[-1]), counts[:, None])
            starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
            followed = np.stack([np.add.reduceat(x.astype(np.int64), starts) for x in (counts, counts == 1, counts == 2, counts > 2)], axis=1)
            # Most contexts are followed by single words only, whose number says all.
            single = followed[:, 0] == followed[:, 1]
            _save_counts(model.folder, f"singles-{n}-{bucket}", contexts[starts[single]], followed[single, :1])
            _save_counts(model.folder, f"followed-{n}-{bucket}", contexts[starts[~single]], followed[~single])
            rows = [(-n, b"", b"", b"", occurring(bucket, counts).tobytes()), *passed_on(*_summed(grams[1:]))]
            return pa.table(dict(zip(names, map(list, zip(*rows)))))

        return save

    def save(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            told = [np.frombuffer(x.as_buffer(), np.int64).tolist() for x in table.column("counts")]
            return pa.table({"bucket": [bucket] * len(told), "ids": told, "numbers": pa.array([[]] * len(told), pa.list_(pa.int64()))})
        (first, second), counts = received(table, 2)
        _save_counts(model.folder, f"grams-2-{bucket}", _mixed(first, second), counts[:, None])
        rows = [(-2, occurring(bucket, counts), np.zeros(0, np.int64))]
        ids, starts = np.unique(first, return_index=True)
        sums = [np.add.reduceat(x, starts) for x in (counts, counts == 1, counts == 2, counts > 2)] if len(ids) else [ids] * 4
        for to, at in _by_bucket(np.searchsorted(model.offsets, ids, "right") - 1):
            rows.append((to, ids[at], np.concatenate([s[at] for s in sums])))
        ids, follows = np.unique(second, return_counts=True)
        for to, at in _by_bucket(np.searchsorted(model.offsets, ids, "right") - 1):
            rows.append((to, ids[at], follows[at]))
        return pa.table({"bucket": [r[0] for r in rows], "ids": [r[1].tolist() for r in rows], "numbers": [r[2].tolist() for r in rows]})

    made = docs.select("text").mapInArrow(count, COUNTS)
    for n in range(model.order, 2, -1):
        made = made.groupBy("bucket").applyInArrow(save_longer(n), COUNTS)
    parts = staged(made.groupBy("bucket").applyInArrow(save, "bucket long, ids array<long>, numbers array<long>"), "parts")
    told = parts.where("bucket < 0").select("bucket", "ids").collect()  # a row per bucket and length
    for n in range(2, model.order + 1):
        seen = np.array([r.ids for r in told if r.bucket == -n], np.int64).reshape(-1, 7)
        model.held[n], model.discounts[n] = frozenset(seen[:, 0].tolist()), discounts(seen[:, 2:6].sum(axis=0))
        if n == 2:
            model.pairs = int(seen[:, 1:].sum())

    def finish(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        n = int(model.offsets[bucket + 1] - model.offsets[bucket])
        sums, follows = np.zeros((4, n), np.int64), np.zeros(n, np.int64)
        for ids, numbers in zip(table.column("ids"), table.column("numbers")):
            at, numbers = ids.values.to_numpy() - model.offsets[bucket], numbers.values.to_numpy()
            if len(numbers) == len(at):
                follows[at] += numbers
            else:
                sums[:, at] += numbers.reshape(4, -1)
        save_array(model.folder, f"total-{bucket}", sums[0])
        save_array(model.folder, f"backoff-{bucket}", (model.discounts[2][1:] @ sums[1:] / np.maximum(1, sums[0])).astype(np.float32))
        save_array(model.folder, f"follows-{bucket}", follows)
        return pa.table({"seen": [np.bincount(np.minimum(follows, 5), minlength=6).tolist()]})

    rows = parts.where("bucket >= 0").groupBy("bucket").applyInArrow(finish, "seen array<long>").collect()
    seen = np.array([r.seen for r in rows]).reshape(-1, 6).sum(axis=0)
    model.word_discounts = discounts(seen[1:5])
    taken = model.word_discounts[1:] @ [seen[1], seen[2], seen[3:].sum()]
    model.reserve = float(taken / model.pairs) if model.pairs else 1.0


def _sorting_keys(grams: np.ndarray) -> tuple[np.ndarray, int]:
    """A number per run that sorts like the run, and the bits of each word in it; 0 bits
    if leading words had to be replaced by their rank to fit into the number."""
    bits = used = int(grams.max()).bit_length() if grams.size else 0
    keys, whole = grams[0].astype(np.uint64), True
    for row in grams[1:]:
        if used + bits > 64:
            ranked, keys = np.unique(keys, return_inverse=True)
            keys, used, whole = keys.astype(np.uint64), len(ranked).bit_length(), False
        keys, used = keys << np.uint64(bits) | row.astype(np.uint64), used + bits
    return keys, bits if whole else 0


def _ranked(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word numbers of the runs in order, and the runs with each number's place among them."""
    there = np.zeros(int(grams.max()) + 1, bool)
    there[grams] = True
    words = np.flatnonzero(there)
    places = np.empty(len(there), np.int32)
    places[words] = np.arange(len(words))
    return words, places[grams]


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _summed(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order, with the sum of their counts (1 each if none are given)."""
    words, places, top = None, grams, int(grams.max(initial=0))
    if top.bit_length() * len(grams) > 64 and top < 2 * grams.size:  # else the table of places outgrows the runs
        words, places = _ranked(grams)  # they take fewer bits than the numbers of a large vocabulary
    keys, bits = _sorting_keys(places)
    if counts is None and bits:
        keys, counts = np.unique(keys, return_counts=True)
        shifts = np.arange(len(grams) - 1, -1, -1, dtype=np.uint64)[:, None] * np.uint64(bits)
        runs = (keys >> shifts & np.uint64((1 << bits) - 1)).astype(np.int64)
        return runs if words is None else words[runs], counts
    order = np.argsort(keys)
    starts = np.flatnonzero(_starts(keys[order]))
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    return grams[:, order[starts]], np.add.reduceat(counts, starts) if len(starts) else counts


def fit(docs: DataFrame, order: int = ORDER) -> KneserNey:
    """Count runs of up to ``order`` words, at least 2, on the whole texts of all given rows; a NULL text is one end."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = KneserNey(scratch_path(docs.sparkSession, "kneser-ney"), max(0, (buckets - 1).bit_length()), order)
    _count_words(docs, model)
    _count_grams(docs, model)
    return model


FIELDS = [T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")] + [
    T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("perplexity", T.DoubleType())
]


def lm_scores(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Log10 probability of every whole text under the model, beside that of a plain
    unigram model with ``ADDED`` counts, and the perplexity per token.

    A NULL or empty text is one end token. Repeated rows get equal scores.
    """

    def compute(texts: list[str]) -> list[np.ndarray]:
        grams, sizes, known, places = _stream(texts, model)
        starts = np.cumsum(sizes) - sizes
        score = np.add.reduceat(model.log_probability(*grams[::-1]), starts)
        count = model.of_words(known, "count")
        base = np.log10((count + ADDED) / (model.tokens + ADDED * (model.words + 1)))[places]
        return [sizes, np.add.reduceat((count > 0).astype(np.int64)[places], starts), np.full(len(texts), model.tokens), np.add.reduceat(base, starts), score, 10 ** np.minimum(-score / sizes, 300)]

    return map_texts(docs, ["doc_id"], compute, FIELDS)


def _distinct(first: np.ndarray, second: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Distinct pairs, and the place of each given pair among them; -1 is a number like others."""
    keys, _ = _sorting_keys(np.stack([first, second]) + 1)
    order = np.argsort(keys)
    new, place = _starts(keys[order]), np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return (first[order[new]], second[order[new]]), place
