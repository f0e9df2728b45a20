"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped arrays.

A table is range-partitioned into shards by hash. Within a shard the hashes are sorted, and an
offset index splits them into buckets of about 16. The shard and bucket imply the leading bits, so a
compact shard stores only the low 32 bits of each hash. This gives a false positive rate of one in
2 ** 28 lookups, regardless of table size. Rows are dictionary-encoded to avoid storing duplicates.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tableferry.llm.array_files import map_arrays, write_arrays
from tableferry.llm.batches import group_by_key, lengths_to_offsets

_BUCKET_SIZE = 16
_MAX_MAPPED_SHARDS = 8192
_HALF_BITS = np.uint64(32)
_LOW_MASK = np.uint64(0xFFFFFFFF)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row of integers using the SplitMix64 constants."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64)
        state += np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        state ^= state >> np.uint64(31)
    return state


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each hash. Shard ids are non-decreasing in hash order."""
    return ((hashes >> _HALF_BITS) * np.uint64(shards) >> _HALF_BITS).view(np.int64)


def write_shard(
    folder: str,
    shard_id: int,
    shards: int,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    compact: bool = True,
) -> None:
    """Write one shard's distinct hashes, each with its row of non-negative integers."""
    n_buckets = len(hashes) // _BUCKET_SIZE + 1
    buckets = _assign_buckets(hashes, shards, n_buckets)
    order = np.argsort(
        (buckets.view(np.uint64) << _HALF_BITS) | (hashes & _LOW_MASK)
        if compact
        else hashes
    )
    offsets = lengths_to_offsets(np.bincount(buckets, minlength=n_buckets))
    keys = hashes[order].astype(np.uint32 if compact else np.uint64)
    codes = pa.array(hash_rows(columns)).dictionary_encode().indices.to_numpy()
    unique_indices = np.zeros(codes.max(initial=-1) + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    rows = np.stack([column[unique_indices] for column in columns])
    arrays = (
        downcast_unsigned(offsets),
        keys,
        downcast_unsigned(codes[order]),
        downcast_unsigned(rows),
    )
    write_arrays(f"{folder}/{shard_id}", arrays)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


class ShardedHashTable:
    """A memory-mapped lookup table. Workers on the same machine share its pages."""

    def __init__(self, folder: str, shards: int, width: int):
        self._shards, self._width = shards, width
        self._open = lru_cache(_MAX_MAPPED_SHARDS)(
            lambda shard_id: map_arrays(f"{folder}/{shard_id}")
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the column values for each hash, returning zeros for missing hashes."""
        result = np.zeros((self._width, len(hashes)), np.int64)
        for shard_id, indices in group_by_key(
            assign_shards(hashes, self._shards), np.arange(len(hashes))
        ):
            offsets, keys, codes, rows = self._open(shard_id)
            if not len(keys):
                continue
            queries = hashes[indices]
            buckets = _assign_buckets(queries, self._shards, len(offsets) - 1)
            starts = offsets[buckets].astype(np.int64)
            stops = offsets[buckets + 1]
            queries = queries.astype(keys.dtype)
            positions = _search_ranges(keys, queries, starts, stops - starts)
            hits = np.flatnonzero(
                (keys.take(positions, mode="clip") == queries) & (positions < stops)
            )
            result[:, indices[hits]] = rows[:, codes[positions[hits]]]
        return result


def _assign_buckets(hashes: np.ndarray, shards: int, n_buckets: int) -> np.ndarray:
    within_shard = (hashes >> _HALF_BITS) * np.uint64(shards) & _LOW_MASK
    return (within_shard * np.uint64(n_buckets) >> _HALF_BITS).view(np.int64)


def _search_ranges(
    keys: np.ndarray, queries: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Binary-search each range for the last key <= its query, defaulting to the range start."""
    for _ in range(max(int(sizes.max()) - 1, 0).bit_length()):
        halves = sizes >> 1
        starts = starts + halves * (keys.take(starts + halves, mode="clip") <= queries)
        sizes = sizes - halves
    return starts
