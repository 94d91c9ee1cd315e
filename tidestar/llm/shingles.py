"""Hashes of words and of runs of words, for use inside tasks."""

import numpy as np
from xxhash import xxh3_64_intdigest

_MINHASH_CHUNK = 512


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words."""
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct shingles' hashes, sorted. A text of fewer words is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    hashes = np.sort(ngram_hashes(words, min(width, len(words))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class MinHasher:
    """Sketches a set as one 16-bit token for each of ``size`` random orders of all shingles.

    The token names the set's first shingle in that order. Two sets have the same token with a
    probability that equals their Jaccard similarity.
    """

    def __init__(self, size: int, seed: int):
        drawn = np.random.default_rng(seed).integers(
            1 << 32, size=(2, size), dtype=np.uint32
        )
        self._masks = drawn[0]
        self._multipliers = drawn[1] | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> bytes:
        least = np.full(len(self._masks), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), _MINHASH_CHUNK):
            places = (
                shingles[start : start + _MINHASH_CHUNK, None].astype(np.uint32)
                ^ self._masks
            )
            places *= self._multipliers
            np.minimum(least, places.min(axis=0), out=least)
        return least.astype("<u2").tobytes()
