"""Words and word shingles of a text, as the operators of this package count them.

A word is a run of characters other than the ASCII blanks (space and U+0009 to U+000D).
"""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit constants that mix word hashes into shingle hashes.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str | None) -> list[bytes]:
    """The words of a whole text in UTF-8; none for NULL. ``bytes.split`` cuts at exactly the ASCII blanks."""
    return text.encode().split() if text else []


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words, A-Z in lower case.

    A text with fewer words is one shingle, its whole sequence; a text without words has none.
    """
    found = [w.lower() for w in words(text)]
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(width, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = mixed * _STEP + hashes[k : len(found) - size + 1 + k]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _FOLD
    return np.unique(mixed ^ (mixed >> np.uint64(29)))
