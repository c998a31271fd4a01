"""Cuckoo filters over 128-bit keys: small sets that answer "maybe" or "surely not" and allow removals.

A key leaves a fingerprint of 16 bits in one of two buckets of four slots; either
bucket follows from the other and the fingerprint, so a resident can make room
by moving to its other bucket. Keys are rows of two unsigned 64-bit numbers.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Share of slots that a new filter fills at most, and rounds of moves before a filter counts as full.
MOST_FILLED, MOST_MOVES = 0.7, 500


def new_filter(keys: int) -> np.ndarray:
    """An empty filter with room for so many keys: one row of slots for each bucket."""
    buckets = 1 << max(3, int(np.ceil(np.log2(max(keys, 1) / SLOTS / MOST_FILLED))))
    return np.zeros((buckets, SLOTS), np.uint16)


def _places(filled: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints (never 0, which marks a free slot) and first buckets."""
    prints = np.maximum(keys[:, 0] & np.uint64(0xFFFF), 1).astype(np.uint16)
    return prints, (keys[:, 1] & np.uint64(len(filled) - 1)).astype(np.int64)


def _other(filled: np.ndarray, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return buckets ^ (prints.astype(np.int64) * 0x5BD1E995 & (len(filled) - 1))


def holds(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; false only for keys that are not."""
    prints, buckets = _places(filled, keys)
    return ((filled[buckets] == prints[:, None]).any(1)
            | (filled[_other(filled, prints, buckets)] == prints[:, None]).any(1))


def _nth_of_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by bucket, and each row's place among those of its bucket."""
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    return order, np.arange(len(ordered)) - np.searchsorted(ordered, ordered)


def insert(filled: np.ndarray, keys: np.ndarray) -> bool:
    """Add keys that the filter doesn't have yet; false if they don't fit (the filter is then of no use)."""
    prints, buckets = _places(filled, keys)
    rng = np.random.default_rng(len(keys))
    for move in range(MOST_MOVES):
        order, nth = _nth_of_bucket(buckets)
        prints, buckets = prints[order], buckets[order]
        free = np.argsort(filled[buckets] != 0, axis=1, kind="stable")
        fits = nth < (filled[buckets] == 0).sum(1)
        filled[buckets[fits], free[fits, nth[fits]]] = prints[fits]
        prints, buckets, nth = prints[~fits], buckets[~fits], nth[~fits]
        if not len(prints):
            return True
        if move:  # both buckets are full: the first in line takes a slot and its resident moves on
            first = np.flatnonzero(np.diff(buckets, prepend=-1))
            slots = rng.integers(0, SLOTS, len(first))
            residents = filled[buckets[first], slots]
            filled[buckets[first], slots] = prints[first]
            prints[first] = residents
        buckets = _other(filled, prints, buckets)
    return False


def remove(filled: np.ndarray, keys: np.ndarray) -> None:
    """Take out keys that are in the filter, each of them once."""
    prints, buckets = _places(filled, keys)
    for _ in range(2):
        while len(prints):
            hit = filled[buckets] == prints[:, None]
            found = np.flatnonzero(hit.any(1))
            if not len(found):
                break
            slots = hit[found].argmax(1)
            _, once = np.unique(buckets[found] * SLOTS + slots, return_index=True)
            filled[buckets[found[once]], slots[once]] = 0
            left = np.ones(len(prints), bool)
            left[found[once]] = False
            prints, buckets = prints[left], buckets[left]
        buckets = _other(filled, prints, buckets)
