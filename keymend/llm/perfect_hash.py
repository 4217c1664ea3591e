"""Minimal perfect hashing: map n distinct byte strings to exactly n slots, with no probing on lookup.

Keys are hashed into buckets. Starting with the largest, each bucket is assigned a seed that maps all
its keys to free slots (hash and displace; Belazzougui, Botelho and Dietzfelbinger, 2009). A single-key
bucket stores its slot directly, encoded as a negative seed.
"""

import random
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keymend.llm.words import hash_bytes

_MULTIPLIER, _WORD = 0x9E3779B97F4A7C15, 2**64 - 1


class PerfectHash:
    """A read-only mapping from byte strings to non-negative integers."""

    def __init__(self, entries: Mapping[bytes, int]):
        hashes = hash_bytes(list(entries))
        if not entries or len(np.unique(hashes)) < len(entries):
            raise ValueError(
                "a perfect hash needs at least one key, and keys whose hashes differ"
            )
        self._seeds = _find_seeds(hashes.tolist())
        slot_order = np.argsort(self.slots(list(entries)))
        self._keys = pa.array(list(entries), pa.large_binary()).take(slot_order)
        self._values = np.fromiter(entries.values(), np.int32)[slot_order]

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot each key hashes to, without checking membership."""
        hashes, size = hash_bytes(keys), len(self._seeds)
        seeds = self._seeds[hashes % size]
        return np.where(
            seeds < 0,
            ~seeds,
            _displace(hashes, seeds.view(np.uint64), size).view(np.int64),
        )

    def get(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the value for each key, or -1 if the key is not present."""
        slots = self.slots(keys)
        is_present = pc.equal(self._keys.take(slots), pa.array(keys, pa.large_binary()))
        return np.where(
            is_present.to_numpy(zero_copy_only=False), self._values[slots], -1
        )


def _displace(
    key_hash: int | np.ndarray, seed: int | np.ndarray, size: int
) -> int | np.ndarray:
    return (((key_hash ^ seed) * _MULTIPLIER & _WORD) >> 32) % size


def _find_seeds(hashes: list[int]) -> np.ndarray:
    size, rng = len(hashes), random.Random(0)
    buckets = defaultdict(list)
    for key_hash in hashes:
        buckets[key_hash % size].append(key_hash)

    seeds = np.zeros(size, np.int64)
    free_slots = set(range(size))
    for bucket, bucket_hashes in sorted(
        buckets.items(), key=lambda item: -len(item[1])
    ):
        if len(bucket_hashes) == 1:
            seeds[bucket] = ~free_slots.pop()
            continue
        slots = set()
        while len(slots) < len(bucket_hashes):
            seeds[bucket] = seed = rng.getrandbits(63)
            slots = {
                _displace(key_hash, seed, size) for key_hash in bucket_hashes
            } & free_slots
        free_slots -= slots
    return seeds
