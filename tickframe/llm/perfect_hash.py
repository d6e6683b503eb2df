"""Minimal perfect hashing: n known keys take the slots 0 to n-1, without a gap or a clash.

Keys are dealt into small buckets. Larger buckets come first; each tries seeds until one sends
all of its keys to free slots. A bucket of one key names its slot outright. The keys are kept in
slot order, so a word that is not among them is recognised exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_KEYS = 4
_SEEDS_AT_ONCE = 256


def _digests(words: Sequence[bytes], salt: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(word, salt) for word in words), np.uint64, len(words))


def _slots(digests: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    mixed = (digests ^ (seeds.astype(np.uint64) + np.uint64(1)) * _SPREAD) * _SPREAD
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of a fixed set of distinct keys. ``keys`` holds them in slot order."""

    def __init__(self, keys: Sequence[bytes]):
        self.salt = 0
        while len(np.unique(digests := _digests(keys, self.salt))) < len(keys):
            self.salt += 1          # two keys with one digest could never be parted
        size = len(keys)
        bucket = (digests % np.uint64(size // _BUCKET_KEYS + 1)).astype(np.int64)
        self.seeds = np.zeros(size // _BUCKET_KEYS + 1, np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=len(self.seeds))
        ends = np.cumsum(counts)
        taken, slots = np.zeros(size, bool), np.empty(size, np.int64)
        for at in np.argsort(-counts, kind="stable"):
            if counts[at] < 2:
                break
            members = order[ends[at] - counts[at]:ends[at]]
            self.seeds[at], slots[members] = self._place(digests[members], taken)
            taken[slots[members]] = True
        single = np.flatnonzero(counts == 1)
        free = np.flatnonzero(~taken)
        slots[order[ends[single] - 1]] = free
        self.seeds[single] = -1 - free
        self.keys = np.empty(size, object)
        self.keys[slots] = list(keys)

    @staticmethod
    def _place(digests: np.ndarray, taken: np.ndarray) -> tuple[int, np.ndarray]:
        """The first seed that gives every digest a free slot of its own, and these slots."""
        start = 0
        while True:
            seeds = np.arange(start, start + _SEEDS_AT_ONCE)
            tried = _slots(digests, seeds[:, None], len(taken))
            ranked = np.sort(tried, axis=1)
            fits = ~taken[tried].any(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if fits.any():
                return start + int(fits.argmax()), tried[fits.argmax()]
            start += _SEEDS_AT_ONCE

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """The slot of every word, -1 for words that are not among the keys."""
        if not len(self.keys) or not len(words):
            return np.full(len(words), -1, np.int64)
        digests = _digests(words, self.salt)
        seeds = self.seeds[(digests % np.uint64(len(self.seeds))).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, _slots(digests, np.maximum(seeds, 0), len(self.keys)))
        wanted = np.empty(len(words), object)
        wanted[:] = words
        return np.where(self.keys[slots] == wanted, slots, -1)
