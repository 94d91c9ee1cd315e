"""A vectorized cuckoo filter over 64-bit hashes.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (CoNEXT 2014). Each item is stored as
a 16-bit fingerprint in one of two buckets. There are no false negatives, the false positive rate is
about one in 10,000, and unlike a Bloom filter it supports deletion.
"""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """A filter loaded from ``slots``: a power-of-two number of buckets, with 0 for an empty slot."""

    def __init__(self, slots: bytes):
        self._buckets = (
            np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct hashes, capping the load factor at 2/3 to allow inserts."""
        n_buckets = 1 << (3 * len(hashes) // (2 * _SLOTS_PER_BUCKET)).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        stored = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (stored == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert new items. Return False if the filter overflowed and must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket, evicting a random entry if the bucket is full.
            target_buckets, indices = np.unique(buckets, return_index=True)
            is_free = self._buckets[target_buckets] == 0
            victim_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(indices))
            pos = target_buckets, np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), victim_slots
            )
            fingerprints[indices], self._buckets[pos] = (
                self._buckets[pos],
                fingerprints[indices],
            )
            pending = fingerprints != 0
            fingerprints, buckets = (
                fingerprints[pending],
                self._other(buckets, fingerprints)[pending],
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete items. Deleting a non-member may remove an item with the same fingerprint."""
        fingerprints, buckets = self._locate(hashes)
        for fingerprint, *pair in zip(
            fingerprints, buckets, self._other(buckets, fingerprints)
        ):
            pair_idx, slot = np.argwhere(self._buckets[pair] == fingerprint)[0]
            self._buckets[pair[pair_idx], slot] = 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = ((hashes >> 32) % 0xFFFF + 1).astype(np.uint16)
        return fingerprints, hashes & (len(self._buckets) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's alternate bucket, given either of its two buckets."""
        return buckets ^ (
            (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8) & (len(self._buckets) - 1)
        )
