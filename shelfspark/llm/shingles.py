"""Hashes of word shingles for many texts at a time."""

from __future__ import annotations

import numpy as np

# Odd constants of 64 bits, for multiplicative hashing.
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_LETTER_POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64))
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX2
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    sizes = ends - starts
    letters = np.flatnonzero(~space)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    values = (data[letters].astype(np.uint64) + np.uint64(1)) * _LETTER_POWERS[place & 4095]
    return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64)), counts


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words, text by text: text number, hash, and times it occurs.

    Rows are sorted by text and hash (48 bits).  A text of fewer words is one
    shingle, an empty one too, so that equal short texts are alike.
    """
    words, counts = word_hashes(texts)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]) + size * np.arange(len(texts))
    padded = np.zeros(len(words) + size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + size * np.repeat(np.arange(len(texts)), counts)] = words
    number = np.maximum(1, counts - size + 1)
    owner = np.repeat(np.arange(len(texts)), number)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number) + starts[owner]
    total = np.zeros(len(owner), np.uint64)
    for k in range(size):
        total = total * MIX + padded[at + k]
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (mix(total) >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), times


def in_groups(texts: list[bytes], most: int = 2 << 20):
    """Ranges of texts with about ``most`` bytes together, and fewer than 65,536 of them."""
    first, size = 0, 0
    for k, t in enumerate(texts):
        if k > first and (size + len(t) > most or k - first >= 60_000):
            yield first, k
            first, size = k, 0
        size += len(t)
    if first < len(texts):
        yield first, len(texts)
