"""Suffix arrays by induced sorting, on the bytes of one bounded shard.

Suffixes are ordered by their first ``DEPTH`` bytes, which is all that a search for repeated
passages of up to that length needs.
"""

from __future__ import annotations

import numpy as np

DEPTH = 56


def leading_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like the bytes."""
    padded = np.concatenate([text, np.zeros(DEPTH + 8, np.uint8)])
    return np.ndarray((len(text) + DEPTH,), ">u8", padded, strides=(1,)).astype(np.uint64)


def _order(words: np.ndarray, starts: np.ndarray, depth: int = 0) -> np.ndarray:
    """``starts`` in suffix order: by eight bytes, then recursively those that are still equal."""
    keys = words[starts + depth]
    order = np.argsort(keys, kind="stable")
    starts, keys = starts[order], keys[order]
    if depth + 8 < DEPTH and len(starts) > 1:
        same = keys[1:] == keys[:-1]
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        if tied.any():
            group = np.concatenate([[0], np.cumsum(~same)])[tied]
            inner = _order(words, starts[tied], depth + 8)
            # Back to the groups of equal beginnings, in the order found inside each.
            rank = np.empty(len(words), np.int64)
            rank[starts[tied]] = group
            starts[tied] = inner[np.argsort(rank[inner], kind="stable")]
    return starts


def _spread(before: np.ndarray, letters: np.ndarray, lists: list[list[np.ndarray]]) -> None:
    """Append places to the lists of their letters, keeping their order."""
    order = np.argsort(letters, kind="stable")
    before, letters = before[order], letters[order]
    cuts = np.flatnonzero(np.diff(letters)) + 1
    for part, letter in zip(np.split(before, cuts), letters[np.concatenate([[0], cuts])] if len(letters) else []):
        lists[letter].append(part)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All places of ``text`` in suffix order.

    A suffix is *larger* than its successor or *smaller*. Only smaller ones that follow a larger
    one are sorted; the order of all others is induced letter by letter, first the larger
    suffixes upwards, then the smaller ones downwards.
    """
    size = len(text)
    if size == 0:
        return np.empty(0, np.int64)
    changes = np.concatenate([np.flatnonzero(text[1:] != text[:-1]), [size - 1]])
    rising = np.concatenate([text[changes[:-1] + 1] > text[changes[:-1]], [False]])
    smaller = np.repeat(rising, np.diff(changes, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed = _order(leading_words(text), leftmost)
    _spread(placed, text[placed], seeds)

    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([size - 1]))
    for letter in range(256):
        done = 0
        while done < len(larger[letter]):       # places of this letter may induce more of it
            part = larger[letter][done] - 1
            done += 1
            part = part[part >= 0]
            part = part[~smaller[part]]
            _spread(part, text[part], larger)
        for part in seeds[letter]:
            _spread(part - 1, text[part - 1], larger)

    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    for letter in reversed(range(256)):
        done = 0
        while done < len(falling[letter]):
            part = falling[letter][done] - 1
            done += 1
            part = part[part >= 0]
            part = part[smaller[part]]
            _spread(part, text[part], falling)
        for part in reversed(larger[letter]):
            part = part[::-1] - 1
            part = part[part >= 0]
            part = part[smaller[part]]
            _spread(part, text[part], falling)
    # Smaller suffixes were found from the last to the first.
    return np.concatenate([part for letter in range(256) for part in
                           larger[letter] + [p[::-1] for p in reversed(falling[letter])]])


def repeats_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each rank, whether the suffix shares ``length`` bytes with the one ranked before it.

    Common prefixes are compared in text order, where neighbouring places read neighbouring
    bytes, and then permuted to ranks.
    """
    words = leading_words(text)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    for at in [*range(0, length - 7, 8), length - 8]:
        places = places[words[places + at] == words[before[places] + at]]
    same = np.zeros(len(text), bool)
    same[places] = True
    return same[order]
