"""Word shingles of a text as sets of 64-bit hashes, for tasks that run on Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class WordHashes(dict):
    """Word to 64-bit hash, computed on first use. Lives as long as one batch."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    Words are runs between spaces and the controls 0x09-0x0D, with A-Z lower-cased.
    A text with fewer words has one shingle, its whole word sequence; a text without
    words, or no text, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(width, len(codes))
    count = len(codes) - span + 1
    # The start value keeps a short whole sequence apart from a full shingle.
    mixed = np.full(count, span, np.uint64)
    for k in range(span):
        mixed = (mixed ^ codes[k:k + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
