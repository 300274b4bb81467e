"""Words of many texts at once, as positions in one byte array."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = 4
CHUNK_CHARS = 1_000_000
PLACES = 32

_LETTER = re.compile(r"[^\W\d_]")
# Bytes of words stay: ASCII letters and all of other scripts. The rest becomes a blank.
_TO_WORDS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
_KEYS = np.random.default_rng(0).integers(1 << 63, size=(PLACES, 256), dtype=np.uint64)


@dataclass
class Words:
    """``start`` of each word in ``data``, the ``doc`` it belongs to, and a 64-bit ``mark`` that equal words share."""

    data: np.ndarray
    start: np.ndarray
    doc: np.ndarray
    mark: np.ndarray
    lettered: np.ndarray


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs such as a half or a number in a circle are none."""
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def read_words(texts: list[str | None]) -> Words:
    """Lower-cased runs of letters of whole texts; ``lettered`` tells which texts have a letter."""
    lettered = np.array([has_letter(t) for t in texts], bool)
    parts = [t.lower().encode("utf-8", "replace").translate(_TO_WORDS) if k else b"" for t, k in zip(texts, lettered)]
    data = np.frombuffer(b" " * GAP + b"".join(p + b" " * GAP for p in parts), np.uint8)
    inside = data != 0x20
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.cumsum([GAP + len(p) for p in parts]) if parts else np.zeros(0, np.int64)
    doc = np.searchsorted(ends, start - GAP, side="right")
    if not len(start):
        return Words(data, start, doc, np.zeros(0, np.uint64), lettered)
    letter = np.flatnonzero(inside)
    first = np.searchsorted(letter, start)
    place = np.arange(len(letter)) - np.repeat(first, np.diff(np.append(first, len(letter))))
    mark = np.add.reduceat(_KEYS[place % PLACES, data[letter]] * (place // PLACES * 2 + 1).astype(np.uint64), first)
    return Words(data, start, doc, mark, lettered)


def bucket(mark: np.ndarray, bits: int, nth: int = 0) -> np.ndarray:
    """One of ``2 ** bits`` buckets for each mark; each ``nth`` deals them differently."""
    factor = np.uint64(0x9E3779B97F4A7C15 + 2 * nth * 0x632BE59BD9B4E019 & (1 << 64) - 1 | 1)
    mixed = mark * factor
    return ((mixed ^ (mixed >> np.uint64(29))) * factor >> np.uint64(64 - bits)).astype(np.int64)


def chunks(texts: Iterable, most: int = CHUNK_CHARS) -> Iterator[list[str | None]]:
    """Whole texts in lists of about ``most`` characters, so that arrays stay small."""
    some, size = [], 0
    for text in texts:
        value = text.as_py() if isinstance(text, pa.Scalar) else text
        some.append(value)
        size += len(value or "")
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


def drawn(rows: DataFrame, label: str, text: str, most: int, chars: int, share: float = 1.0, key: str = "doc_id") -> Column:
    """Whether a row belongs to a sample of its label, by a hash of its key.

    A label's sample is expected to have ``most`` rows, ``chars`` characters or
    ``share`` of the rows, whichever is least.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)), F.sum(F.length(text))).collect()
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 33) / float(1 << 31)
    chosen = F.lit(False)
    for value, n, length in sizes:
        chosen = chosen | ((F.col(label) == value) & (draw < min(most / n, chars / max(length or 0, 1), share)))
    return F.coalesce(chosen, F.lit(False))
