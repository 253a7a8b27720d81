"""Words and word shingles of texts: the shared definitions, and 64-bit hashes of them in bulk.

A word is a longest run of characters other than the six ASCII white-space
characters, so every script is cut the same way and bytes, Java and Python
agree on the cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one word / one gap between words, in Java and Python patterns alike.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

# Texts are hashed in blocks of about this many bytes, cut between words.
_BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def normalised_gaps(text: Column) -> Column:
    """The text with every run of white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_GAP_BYTES = np.zeros(256, dtype=bool)
_GAP_BYTES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES[_GAP_BYTES] = 0
_POWERS = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def _position_factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < count:
        size = max(count, 2 * _BLOCK_BYTES)
        _POWERS[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
    return _POWERS[0][:count], _POWERS[1]


def _block_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = ~_GAP_BYTES[codes]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    factors, inverses = _position_factors(len(codes))
    sums = np.add.reduceat(_BYTE_VALUES[codes] * factors, starts)
    return mixed(sums * inverses[starts])


def _blocks(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > 2 * _BLOCK_BYTES:
        end = data.find(b" ", start + _BLOCK_BYTES)
        if end < 0:
            break
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order; ``lower`` folds A-Z first."""
    data = text.encode("utf-8", "replace")
    parts = [_block_hashes(part) for part in _blocks(data.lower() if lower else data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for offset in range(size):
        total = mixed(total + words[offset : offset + count])
    return np.unique(total)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    for text in texts:
        yield shingle_hashes(word_hashes(text or ""), size)
