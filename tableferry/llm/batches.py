"""Arrow helpers that bound task memory by text size in bytes rather than by row count."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with about ``max_bytes`` of ``text`` each, preserving order.

    Texts are never split, so a block can exceed the limit by at most one row. Null texts become
    empty strings.
    """
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        _release_freed_memory()
        texts = batch["text"].fill_null("")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        # Add a small per-row overhead so that blocks of empty texts are also bounded.
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 8)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)
    _release_freed_memory()


def iter_text_blocks(
    text_arrays: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Apply ``iter_row_blocks`` to text arrays instead of record batches."""
    batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
    return (block["text"] for block in iter_row_blocks(batches, max_bytes))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    blanks_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return parts.values.filter(is_word), offsets - blanks_before


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_pieces(
    ids: pa.ListArray, piece_indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Look up the token IDs of each dictionary-encoded piece and concatenate them per text."""
    expanded = ids.take(piece_indices)
    return to_list_array(expanded.values, expanded.offsets.to_numpy()[offsets])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group values by non-negative key, in ascending key order, preserving order within groups."""
    downcast_keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    keys, values = downcast_keys[order], values[order]
    starts = find_run_starts(keys).tolist()
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        yield int(keys[start]), values[start:stop]


def _release_freed_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each
    retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
