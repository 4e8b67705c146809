"""Vectorised hashes of words and runs of words, equal in every process."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can be used."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def wide_word_hashes(words: list[bytes]) -> np.ndarray:
    """Two independent hashes of each word, one per row of the result."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T.copy()


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every run of ``length`` consecutive words, given the words' hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, seed, np.uint64)
    for k in range(length):
        total = total * _STEP + words[k : k + n]
    return mixed(total)
