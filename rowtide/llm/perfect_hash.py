"""Minimal perfect hashing of integer keys using the hash-and-displace algorithm.

Keys are hashed into buckets that average two keys. Each bucket stores a pilot: a seed that hashes
its keys to slots without collisions (Belazzougui, Botelho and Dietzfelbinger, "Hash, displace,
and compress", 2009). A single-key bucket stores its slot directly, encoded as a negative pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from rowtide.llm.arrays import distinct, mix64, lengths_to_offsets

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
_BUCKET_SEED, _SLOT_SEED = 1, 2


def bucket_count(num_keys: int) -> int:
    return num_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket (its index into the pilots) in a hash of ``num_keys`` keys."""
    return (mix64(keys, _BUCKET_SEED) % np.uint64(bucket_count(num_keys))).astype(
        np.int64
    )


def compute_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    hashed = mix64(mix64(keys, _SLOT_SEED) ^ mix64(pilots)) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys one-to-one onto slots 0 to ``len(keys) - 1``."""
    num_keys = len(keys)
    if len(distinct(keys)) < num_keys:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    keys = keys[np.argsort(buckets)]
    starts = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(num_keys, bool)

    # Place large buckets first, while most slots are free. Same-size buckets are tried as a batch.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        for pilot in count():
            if not len(pending):
                break
            slots = compute_slots(
                keys[starts[pending, None] + np.arange(bucket_size)],
                np.array([pilot]),
                num_keys,
            )
            candidates = np.flatnonzero(~is_occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros((len(candidates), bucket_size), bool)
            is_first_occurrence.flat[
                np.unique(slots[candidates], return_index=True)[1]
            ] = True
            assigned = candidates[is_first_occurrence.all(axis=1)]
            is_occupied[slots[assigned]] = True
            pilots[pending[assigned]] = pilot
            pending = np.delete(pending, assigned)
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
