"""Hashes of words and word shingles for whole texts, computed by numpy over the bytes of a text.

Words are runs of anything but ASCII white space, with A-Z folded to lower case. Equal words get
equal 64-bit hashes in every process.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IS_WORD = np.array([b not in b" \t\n\r\v\f" for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _random(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=U64) + U64(seed << 32)) * U64(0x9E3779B97F4A7C15))


BYTE_VALUES = _random(256, 1)


def word_hashes(data: bytes, fold: bool = True) -> np.ndarray:
    """The 64-bit hash of each word of UTF-8 `data`, in order; `fold` takes A-Z as lower case."""
    raw = np.frombuffer(data.translate(LOWER) if fold else data, dtype=np.uint8)
    inside = IS_WORD[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=U64)
    letters = raw[inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    factors = _random(int(lengths.max()), 2) | U64(1)
    return mix(np.add.reduceat(BYTE_VALUES[letters] * factors[place], first) + lengths.astype(U64))


def shingle_set(data: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run, an empty one none."""
    words = word_hashes(data)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, dtype=U64)
    for i, factor in enumerate(_random(size, 3) | U64(1)):
        total += words[i:i + runs] * factor
    return np.unique(mix(total))
