"""Hashes of word n-grams, computed for many texts at once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(words: list[list[bytes]], size: int) -> list[np.ndarray]:
    """The hash of each ``size`` consecutive words of every text, in order.

    A text with fewer words gives one hash of all it has; one without words gives none."""
    ends = np.cumsum([0, *map(len, words)])
    hashes = np.zeros(ends[-1] + size, dtype=np.uint64)
    hashes[: ends[-1]] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain(*words)), np.uint64, ends[-1])
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64))
    grams = np.zeros(ends[-1], dtype=np.uint64)
    for i, factor in enumerate(factors):
        grams += hashes[i : i + ends[-1]] * factor
    grams = mixed(grams)
    found = []
    for a, b in zip(ends, ends[1:]):
        if b - a >= size:
            found.append(grams[a : b - size + 1])
        else:
            short = np.sum(hashes[a:b] * factors[: b - a], keepdims=True) + np.uint64(b - a)
            found.append(mixed(short)[: int(b > a)])
    return found
