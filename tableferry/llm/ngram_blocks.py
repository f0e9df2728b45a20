"""Pack partial n-gram counts into compressed blocks to reduce shuffle size.

One row per n-gram would take about 25 bytes. A block stores one batch's counts for one shard in
columnar form, at about 5 bytes per n-gram.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from tableferry.llm.batches import lengths_to_offsets, find_run_starts
from tableferry.llm.hash_arrays import hash_rows, downcast_unsigned, assign_shards

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "size": pa.int64(),
        "words": pa.list_(pa.binary()),
        "counts": pa.map_(pa.string(), pa.binary()),
    }
)


def pack_counts(
    words: Sequence[np.ndarray], counts: Mapping[str, np.ndarray], n_shards: int
) -> list[dict]:
    """Sum each named count by n-gram (one column per word) and return one block per shard."""
    hashes = hash_rows(words)
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    unique_indices = order[starts]
    words = [column[unique_indices] for column in words]
    sums = {
        name: np.add.reduceat(c[order], starts, dtype=np.int64)
        for name, c in counts.items()
    }
    shard_ids = assign_shards(hashes[unique_indices], n_shards)
    boundaries = [*find_run_starts(shard_ids).tolist(), len(shard_ids)]
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        {
            "shard": shard_ids[start],
            "size": stop - start,
            "words": [
                _compress_byte_planes(column[start:stop], compressor)
                for column in words
            ],
            "counts": {
                name: _compress_byte_planes(c[start:stop], compressor)
                for name, c in sums.items()
            },
        }
        for start, stop in zip(boundaries, boundaries[1:])
    ]


def merge_counts(
    blocks: pa.Table, order: int, count_names: Sequence[str]
) -> tuple[list[np.ndarray], dict[str, np.ndarray]]:
    """Merge blocks into distinct n-grams and their summed counts. Missing counts default to 0."""
    rows = [row for row in blocks.to_pylist(maps_as_pydicts="strict") if row["size"]]
    decompressor = zstandard.ZstdDecompressor()
    empty = np.empty(0, np.uint8)
    words = [
        np.concatenate(
            [
                empty,
                *(
                    _decompress_byte_planes(r["words"][i], r["size"], decompressor)
                    for r in rows
                ),
            ]
        )
        for i in range(order)
    ]
    unique_indices, group_ids = _factorize_hashes(hash_rows(words))
    sums = {}
    for name in count_names:
        total = np.zeros(len(unique_indices), np.uint64)
        for row, start in zip(rows, lengths_to_offsets([row["size"] for row in rows])):
            if name in row["counts"]:
                indices = group_ids[start : start + row["size"]]
                total[indices] += _decompress_byte_planes(
                    row["counts"][name], row["size"], decompressor
                )
        sums[name] = downcast_unsigned(total)
    return [column[unique_indices] for column in words], sums


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct hash, and the group id of every element."""
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    group_ids = np.empty(len(hashes), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(hashes))
    )
    return order[starts], group_ids


def _compress_byte_planes(
    values: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each byte plane separately, so that the high-order bytes compress well."""
    values = downcast_unsigned(values)
    stream = compressor.compressobj()
    parts = []
    for plane in values.view(np.uint8).reshape(len(values), -1).T:
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def _decompress_byte_planes(
    data: bytes, size: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(data, 8 * size), np.uint8).reshape(
        -1, size
    )
    return np.stack(list(planes), axis=1).view(f"u{len(planes)}").ravel()
