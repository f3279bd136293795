"""Byte-pair encoding and decoding with a given rank table.

Every piece of the split pattern is encoded by itself. All vocabulary tokens in it are
found in one Aho-Corasick pass over its bytes, read as Latin-1 characters. From the start
of the piece, the longest token is tried first; a token is accepted if byte-pair merging
would leave it and its left neighbour apart. That test depends on the two tokens only
and is remembered, and a position that turned out to be no token border is never tried
again, so the work grows linearly with the piece.
"""

from __future__ import annotations

import base64
import itertools
import re
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import slice_texts, text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONE_SPACE = re.compile(r" (?=\s|$)")
#: Entries that a worker remembers per table before it starts anew.
REMEMBERED = 150_000
NEVER = 1 << 40


class Coder:
    """Encoder and decoder for one rank table (token bytes to rank, which is the id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {i: t for t, i in ranks.items()}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            if len(token) == 1 or self.half(i):
                self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def half(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merging never makes it."""
        if token not in self.halves:
            text = self.tokens[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                found = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                least = min(found)
                if least >= token:
                    break
                at = found.index(least)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 2 and all(p in self.ranks for p in parts)
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if whole else None
        return self.halves[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        Follows the tokens that touch the border back in time: at each moment a merge
        across it would come first if its rank is below those of the merges that made
        the tokens on either side grow; of equal ranks the leftmost merge comes first.
        """
        grown_left = grown_right = NEVER
        tokens, ranks = self.tokens, self.ranks
        while True:
            across = ranks.get(tokens[left] + tokens[right], NEVER)
            if across < grown_left and across <= grown_right and across != NEVER:
                return False
            a = left if len(tokens[left]) > 1 else -1
            b = right if len(tokens[right]) > 1 else -1
            if a < 0 and b < 0:
                return True
            if a >= b:  # the later merge is undone first; of equal ones the right one
                if a == b:
                    grown_right, right = right, self.half(right)[0]
                else:
                    grown_left, left = left, self.half(left)[1]
            else:
                grown_right, right = right, self.half(right)[0]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, found in self.automaton.iter(piece.decode("latin-1")):
            starting[end + 1 - found[1]].append(found)  # the longest last
        at, size, out, no_border, apart = 0, len(piece), [], set(), self.apart
        while at < size:
            here = starting[at]
            while here:
                found = here.pop()
                if at + found[1] in no_border:
                    continue
                if out:
                    pair = out[-1][0] << 32 | found[0]
                    fits = apart.get(pair)
                    if fits is None:
                        if len(apart) > REMEMBERED:
                            apart.clear()
                        fits = apart[pair] = self.stay_apart(out[-1][0], found[0])
                    if not fits:
                        continue
                out.append(found)
                at += found[1]
                break
            else:
                no_border.add(at)
                at -= out.pop()[1]
        return tuple([found[0] for found in out])

    def remembered(self, text: str) -> tuple[int, ...] | None:
        found = self.known.get(text)
        if found is None and (found := self.older.get(text)) is not None:
            self.known[text] = found
        return found

    def remember(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        """Keep the ids of a short text; what has not been asked for since ``REMEMBERED``
        others came goes first."""
        if len(text) < 60:
            if len(self.known) > REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[text] = ids
        return ids

    def encode_pieces(self, text: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.pattern.findall(text):
            ids += self.remembered(piece) or self.remember(piece, self.encode_piece(piece.encode("utf-8")))
        return tuple(ids)

    def encode_chunk(self, chunk: str | tuple[str]) -> tuple[int, ...]:
        """The ids of a word with the space before it, or of a text held in a tuple."""
        if isinstance(chunk, tuple):
            return self.encode_pieces(chunk[0])
        spaced = " " + chunk
        return self.remembered(spaced) or self.remember(
            spaced, self.encode_piece(spaced.encode("utf-8")) if chunk.isalpha() else self.encode_pieces(spaced)
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start and end.

        A space before a character that is no white space always starts a piece, so
        texts are cut there and every distinct word is encoded once. Texts with other
        spaces are encoded in one go.
        """
        chunks: list[str | tuple[str]] = []
        bounds = [0]
        for text in texts:
            if LONE_SPACE.search(text):
                chunks.append((text,))
            else:
                start, *rest = text.split(" ")
                chunks.append((start,))
                chunks += rest
            bounds.append(len(chunks))
        index = {c: i for i, c in enumerate(dict.fromkeys(chunks))}
        place = np.fromiter(map(index.__getitem__, chunks), np.int64, len(chunks))
        encoded = [self.encode_chunk(c) for c in index]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32, int(sizes.sum()))
        ids, ends = gathered(ids, (np.cumsum(sizes) - sizes)[place], sizes[place])
        return ids, ends[bounds]


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file: one line per token, its base64 form and its rank."""
    with open(path, "rb") as f:
        return f.read()


_TABLES: dict[str, dict[int, bytes]] = {}
_CODERS: dict[str, Coder] = {}


def token_table(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token id; a worker reads the table once and keeps it between tasks."""
    digest = hashlib.sha256(rank_file).hexdigest()
    if digest not in _TABLES:
        _TABLES[digest] = {int(b): base64.b64decode(a) for a, b in map(bytes.split, rank_file.splitlines())}
    return _TABLES[digest]


def coder(rank_file: bytes) -> Coder:
    """The coder of a rank file, also kept between tasks."""
    digest = hashlib.sha256(rank_file).hexdigest()
    if digest not in _CODERS:
        _CODERS.clear()
        _CODERS[digest] = Coder({t: i for i, t in token_table(rank_file).items()})
    return _CODERS[digest]


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces ``values[start:start + size]`` one after another, and where each begins and ends."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """All columns but ``text``, with ``ids``: the token ids of the whole text.

    A NULL text is the empty text and has no ids. A column named ids is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "ids")]
    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = coder(rank_file)
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = table.encode(slice_texts(part))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), lists], names=schema.names)

    return docs.select(*[f.name for f in kept], "text").mapInArrow(run, schema)


def decoded(ids: Column, rank_file: bytes) -> Column:
    """The bytes that the token ids stand for; NULL ids give no bytes."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_table(rank_file)
        sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        letters, starts = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            made = []
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256).fill_null([])
                flat = part.flatten().to_numpy()
                text, ends = gathered(letters, starts[flat], sizes[flat])
                rows = np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy())])
                made.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(text)]))
            yield pa.concat_arrays(made) if made else pa.array([], pa.binary())

    return run(ids)
