"""Cuckoo filters (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over 64-bit hashes.

A filter is a table of buckets with four 16-bit fingerprints each. It has no false negatives,
has a false positive rate of about 1 in 10,000, and supports deletion.
"""

from collections.abc import Sequence

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
# A new filter is left half empty, so that later insertions rarely force a rebuild.
INITIAL_LOAD_FACTOR = 0.5


def _get_fingerprint_and_bucket(keys, num_buckets):
    """Return the nonzero fingerprint and the primary bucket. A key's low bits are reserved for shard selection."""
    return (keys >> 47) % 0xFFFF + 1, (keys >> 20) & (num_buckets - 1)


def _get_alternate_bucket(bucket, fingerprint, num_buckets):
    return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & (num_buckets - 1)


class CuckooFilter:
    def __init__(self, serialized: bytes):
        self.table = (
            np.frombuffer(serialized, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: Sequence[int]) -> "CuckooFilter":
        """Build a filter containing `keys`, doubling its capacity until they all fit."""
        num_buckets = (
            1 << int(len(keys) / (SLOTS_PER_BUCKET * INITIAL_LOAD_FACTOR)).bit_length()
        )
        while not all(
            map(
                (
                    cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
                ).insert,
                keys,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def insert(self, key: int) -> bool:
        """Insert a key. Return False if the filter is full, in which case it has lost a key and must be rebuilt."""
        fingerprint, bucket = _get_fingerprint_and_bucket(key, len(self.table))
        if self._replace(bucket, 0, fingerprint):
            return True
        for kick in range(MAX_KICKS):
            bucket = _get_alternate_bucket(bucket, fingerprint, len(self.table))
            if self._replace(bucket, 0, fingerprint):
                return True
            slot = (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self.table[bucket, slot] = (
                int(self.table[bucket, slot]),
                fingerprint,
            )
        return False

    def delete(self, key: int) -> None:
        """Delete a key, which must have been inserted previously."""
        fingerprint, bucket = _get_fingerprint_and_bucket(key, len(self.table))
        alternate_bucket = _get_alternate_bucket(bucket, fingerprint, len(self.table))
        if not (
            self._replace(bucket, fingerprint, 0)
            or self._replace(alternate_bucket, fingerprint, 0)
        ):
            raise KeyError(key)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.table[bucket].tolist()
        if old in slots:
            self.table[bucket, slots.index(old)] = new
        return old in slots


class ShardedFilter:
    """Per-shard filters concatenated into one table for vectorized lookups. Key `k` is in shard `k % shards`."""

    def __init__(self, serialized: dict[int, bytes], shards: int):
        tables = [
            CuckooFilter(serialized.get(shard) or bytes(2 * SLOTS_PER_BUCKET)).table
            for shard in range(shards)
        ]
        self.sizes = np.array([len(table) for table in tables])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.concatenate(tables)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        shards = keys % len(self.sizes)
        sizes = self.sizes[shards]
        starts = self.starts[shards]
        fingerprints, buckets = _get_fingerprint_and_bucket(keys, sizes)
        slots = np.hstack(
            [
                self.table[starts + buckets],
                self.table[
                    starts + _get_alternate_bucket(buckets, fingerprints, sizes)
                ],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)
