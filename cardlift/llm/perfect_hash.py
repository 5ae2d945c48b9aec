"""Minimal perfect hashes over 64-bit key hashes, built and probed with NumPy.

n keys get the slots 0 to n - 1 without a gap. Each level is a bit array: a key
that falls on a place alone sets its bit, the others try the next level. A key's
slot is the number of bits set before its own. Keys outside the set may get a slot
as well, so a user compares the key that is stored for the slot.
"""

from __future__ import annotations

import numpy as np

from cardlift.llm.word_hashes import mix

# Places for each key that is left at a level: more make fewer levels and larger arrays.
SPREAD = 2


def _places(hashes: np.ndarray, level: int, words: int) -> np.ndarray:
    return mix(hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(words * 64)


def build(hashes: np.ndarray) -> list[np.ndarray]:
    """The levels for distinct hashes, each an array of 64-bit words; no hashes give no levels."""
    levels, rest = [], np.asarray(hashes, dtype=np.uint64)
    if len(np.unique(rest)) < len(rest):
        raise ValueError("a perfect hash needs distinct key hashes")
    while len(rest):
        words = -(-SPREAD * len(rest) // 64)
        places = _places(rest, len(levels), words)
        taken = np.bincount(places.astype(np.int64), minlength=words * 64)
        levels.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
        rest = rest[taken[places.astype(np.int64)] > 1]
    return levels


def slots(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The slot of every hash, -1 where no level has it."""
    out = np.full(len(hashes), -1, dtype=np.int64)
    left, before = np.arange(len(hashes)), 0
    for level, bits in enumerate(levels):
        places = _places(hashes[left], level, len(bits))
        word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
        hit = (bits[word] >> bit) & np.uint64(1) == 1
        counts = np.bitwise_count(bits).astype(np.int64)
        earlier = before + np.cumsum(counts) - counts
        below = np.bitwise_count(bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1)))
        out[left[hit]] = earlier[word[hit]] + below
        left, before = left[~hit], before + int(counts.sum())
    return out
