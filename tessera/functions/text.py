"""Text analysis as Spark column expressions.

Terms of a text: decompose to Unicode NFD and drop combining marks, lower-case,
split at every character that is not a letter or decimal digit, drop empty
pieces, fold a plural 's' (pieces longer than three characters ending in 's'
but not 'ss'), then drop stop words.

Spark has no Unicode normalization function, so accent folding is a single
``translate`` whose table is derived at import time from the NFD rule in
``unicodedata``: every precomposed character maps to its base letter. Marks
already written separately are removed with a regular expression. Hangul
syllables, the only characters whose NFD is several letters, are decomposed
arithmetically, and only in texts that contain them.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English stop words dropped from documents and queries.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it",
    "not", "of", "on", "or", "other", "the", "to", "with",
)


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """(matching, replacement) for ``translate``: characters whose NFD form is
    one base character plus marks map to that character; characters made only
    of marks are removed (listed after the mapped ones)."""
    mapped_from, mapped_to, removed = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1:
            mapped_from.append(ch)
            mapped_to.append(base)
        elif not base:
            removed.append(ch)
    return "".join(mapped_from + removed), "".join(mapped_to)


# Hangul syllables and the jamo they decompose into (Unicode's algorithmic rule).
HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3
LEADING_FIRST, VOWEL_FIRST, TRAILING_BASE = 0x1100, 0x1161, 0x11A7
VOWELS_TIMES_TRAILING, TRAILING_COUNT = 588, 28


def _utf32_hex(cp: Column) -> Column:
    return F.lpad(F.hex(cp), 8, "0")


def decompose_hangul(text: Column) -> Column:
    """Replace each Hangul syllable by its leading, vowel and (if any)
    trailing jamo. The text is handled as UTF-32, four bytes per code point."""
    hexed = F.hex(F.encode(text, "UTF-32"))
    points = F.transform(
        F.sequence(F.lit(0), (F.length(hexed) / 8).cast("int") - 1),
        lambda i: F.conv(F.substr(hexed, i * 8 + 1, F.lit(8)), 16, 10).cast("int"),
    )

    def jamo(cp):
        index = cp - HANGUL_FIRST
        leading = F.lit(LEADING_FIRST) + F.floor(index / VOWELS_TIMES_TRAILING)
        vowel = F.lit(VOWEL_FIRST) + F.floor((index % VOWELS_TIMES_TRAILING) / TRAILING_COUNT)
        trailing = index % TRAILING_COUNT
        return F.when(
            (cp >= HANGUL_FIRST) & (cp <= HANGUL_LAST),
            F.concat(
                _utf32_hex(leading), _utf32_hex(vowel),
                F.when(trailing > 0, _utf32_hex(F.lit(TRAILING_BASE) + trailing)).otherwise(F.lit("")),
            ),
        ).otherwise(_utf32_hex(cp))

    return F.decode(F.unhex(F.array_join(F.transform(points, jamo), "")), "UTF-32")


def fold_accents(text: Column) -> Column:
    """NFD with combining marks dropped."""
    matching, replacement = accent_fold_table()
    has_hangul = text.rlike(f"[\\x{{{HANGUL_FIRST:X}}}-\\x{{{HANGUL_LAST:X}}}]")
    text = F.when(has_hangul, decompose_hangul(text)).otherwise(text)
    return F.regexp_replace(F.translate(text, matching, replacement), r"\p{M}+", "")


def terms(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """array<string> of the kept terms of ``text``, in order; empty for NULL."""
    pieces = F.split(F.lower(fold_accents(F.coalesce(text, F.lit("")))), r"[^\p{L}\p{Nd}]+")
    pieces = F.filter(pieces, lambda p: p != "")
    folded = F.transform(
        pieces,
        lambda p: F.when(
            (F.char_length(p) > 3) & p.endswith("s") & ~p.endswith("ss"), F.regexp_replace(p, "s$", "")
        ).otherwise(p),
    )
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(folded, lambda t: ~F.array_contains(stop, t))


def normalize_spacing(text: Column) -> Column:
    """Lower-case, collapse runs of Unicode white space to one space, trim."""
    collapsed = F.regexp_replace(F.lower(text), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


@F.pandas_udf(T.StringType())
def nfc(texts):
    """Unicode NFC composition, Arrow-batched (Spark has no built-in)."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def with_normalized_text(df, text_col: str, out_col: str):
    """Add ``out_col``: NFC, lower case, white space runs as one space,
    trimmed. Only rows holding a non-ASCII character pass through the Python
    NFC helper; ASCII text is already in NFC."""
    text = F.col(text_col)
    wide = text.rlike(r"[^\x00-\x7F]")
    plain = df.filter(text.isNull() | ~wide).withColumn(out_col, normalize_spacing(text))
    other = df.filter(wide).withColumn(out_col, normalize_spacing(nfc(text)))
    return plain.unionByName(other)
