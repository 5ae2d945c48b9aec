"""64-bit hashes of words and word shingles, for many texts at once with NumPy.

A word's hash is a polynomial over its bytes modulo 2**64, read off one prefix
sum over all the texts, then mixed. A shingle's hash combines the hashes of its
consecutive words with one odd factor for each place. Equal words and shingles
always get equal hashes, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
# Texts are hashed together up to this many bytes; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, CHUNK_BYTES + 2), _powers(pow(BASE, -1, 2**64), CHUNK_BYTES + 2)


def chunks(texts: Iterable[bytes], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Group texts into lists of at most ``limit`` bytes; a longer text comes alone."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        if group and size + len(text) + 1 > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the n + 1 word offsets of the texts."""
    words, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for group in chunks(texts):
        hashes, offsets = _hash_together(group)
        words.append(hashes)
        counts.append(np.diff(offsets))
    return np.concatenate(words), np.cumsum(np.concatenate(counts))


def _hash_together(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    first_byte = np.concatenate([[0], np.cumsum(lengths)])
    up, down = _chunk_powers() if len(data) <= CHUNK_BYTES + 1 else (_powers(BASE, len(data) + 1), _powers(pow(BASE, -1, 2**64), len(data) + 1))
    word = np.concatenate([[False], ~_SPACE[data]])  # the data ends with a separator
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, first_byte)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and the n + 1 shingle offsets.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(offsets)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width - 1, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    for k in range(width):
        total += padded[k : k + len(words)] * factors[k]
    for t in short:
        own = words[offsets[t] : offsets[t + 1]]
        total[offsets[t]] = np.sum(own * factors[: len(own)], dtype=np.uint64) + np.uint64(len(own))
    made = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - offsets[:-1][text]
    return mix(total[place < made[text]]), np.concatenate([[0], np.cumsum(made)])
