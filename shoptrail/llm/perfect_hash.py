"""Minimal perfect hashing of 64-bit fingerprints using the hash-and-displace algorithm.

Fingerprints are hashed into buckets of two keys on average. Each bucket stores one pilot: a seed
that maps all its keys to free slots or, for a single-key bucket, the bitwise complement of its
slot. As a result, n keys fill exactly n slots, and a lookup reads one pilot. See Belazzougui et
al., "Hash, Displace, and Compress" (2009).
"""

import numpy as np

from shoptrail.llm.arrays import sizes_to_offsets, splitmix64_finalize

PILOT_DTYPE = np.dtype("<i4")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys bijectively, so comparing fingerprints gives no false positives."""
    return splitmix64_finalize(np.asarray(keys, np.int64).view(np.uint64))


def bucket_count(num_slots: int) -> int:
    return num_slots // 2 + 1


def assign_buckets(fingerprints: np.ndarray, num_slots: int) -> np.ndarray:
    return (fingerprints % np.uint64(bucket_count(num_slots))).view(np.int64)


def assign_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_slots: int
) -> np.ndarray:
    """Map each fingerprint to a slot using its bucket's pilot. Unknown ones also map to a slot."""
    hashed_slots = splitmix64_finalize(
        fingerprints ^ splitmix64_finalize(pilots.astype(np.uint64))
    ) % np.uint64(num_slots)
    return np.where(pilots < 0, ~pilots, hashed_slots.view(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots for distinct fingerprints, batching buckets by size, largest first."""
    num_slots = len(fingerprints)
    if len(np.unique(fingerprints)) < num_slots:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = assign_buckets(fingerprints, num_slots)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_slots))
    by_bucket = fingerprints[np.argsort(buckets)]
    offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(num_slots, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            members = by_bucket[offsets[pending, None] + np.arange(size)]
            candidate_slots = assign_slots(members, pilots[pending, None], num_slots)
            is_first_occurrence = np.zeros(candidate_slots.shape, bool)
            is_first_occurrence.flat[
                np.unique(candidate_slots, return_index=True)[1]
            ] = True
            is_placed = (is_first_occurrence & ~is_occupied[candidate_slots]).all(
                axis=1
            )
            is_occupied[candidate_slots[is_placed]] = True
            pending = pending[~is_placed]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
