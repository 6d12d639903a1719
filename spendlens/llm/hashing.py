"""Hashes of words and word shingles, computed batch-wise inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

U64 = np.uint64
GOLDEN = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word, in order; words end at ASCII white space and A-Z count as a-z."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=U64, count=len(words))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, none has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=U64)
    for i in range(size):
        runs = mix(runs * GOLDEN + words[i : len(words) - size + 1 + i])
    return np.unique(runs)


def slices(lengths: list[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose lengths sum to about ``most``, to bound memory; a long item stands alone."""
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield slice(start, len(lengths))
