"""Vectorized byte-pair encoding (BPE) merges over many pieces, using an index of pair positions."""

import heapq
from dataclasses import dataclass

import numpy as np

from tableferry.llm.batches import group_by_key

_NONE = -1
_INDEXING_BLOCK_SIZE = 1 << 17


@dataclass(frozen=True)
class Merges:
    """BPE merge rules indexed by rank, each mapping ``left`` and ``right`` to ``merged``."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the merge table from (left, right, merged) token ids, ordered by rank."""
        left, right, merged = np.array(rules, np.int32).reshape(-1, 3).T
        pair_keys = _pack_pair_keys(left, right)
        order = np.argsort(pair_keys)
        sentinel = np.iinfo(np.int64).max
        return cls(left, right, merged, np.append(pair_keys[order], sentinel), order)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        pair_keys = _pack_pair_keys(left, right)
        indices = np.searchsorted(self.sorted_pairs, pair_keys)
        found = self.sorted_pairs[indices] == pair_keys
        return found, self.sorted_ranks[indices[found]]


class PairIndex:
    """A linked list of the symbols of all pieces, with pair positions indexed by merge rank.

    Each step applies the lowest pending rank at all its positions. A merge affects only adjacent
    pairs, so only those are reindexed; stale index entries are skipped lazily.
    """

    def __init__(self, merges: Merges, symbols: np.ndarray, offsets: np.ndarray):
        self._merges = merges
        # Separators match no rule, which prevents merges across piece boundaries.
        self._symbols = np.insert(symbols.astype(np.int32, copy=False), offsets, _NONE)
        self._separators = offsets + np.arange(len(offsets))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(positions) - 1, _INDEXING_BLOCK_SIZE):
            self._file(positions[:-1][start : start + _INDEXING_BLOCK_SIZE])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies, then return the token ids and each piece's offset."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        token_positions = np.flatnonzero(self._symbols != _NONE)
        return self._symbols[token_positions], np.searchsorted(
            token_positions, self._separators
        )

    def _file(self, positions: np.ndarray) -> None:
        symbols = self._symbols
        found, ranks = self._merges.find(
            symbols[positions], symbols[self._next[positions]]
        )
        for rank, rank_positions in group_by_key(ranks, positions[found]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(rank_positions)

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        starts = np.concatenate(self._positions.pop(rank))
        starts = starts[
            (symbols[starts] == left) & (symbols[self._next[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.sort(starts))
        right_positions = self._next[starts]
        successors = self._next[right_positions]
        symbols[right_positions] = _NONE
        # When two merges are adjacent, the first one indexes the pair between them.
        predecessors = self._previous[starts]
        predecessors = predecessors[symbols[predecessors] != _NONE]
        symbols[starts] = self._merges.merged[rank]
        self._next[starts], self._previous[successors] = successors, starts
        self._file(np.concatenate([predecessors, starts]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one symbol, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self._next[starts[:-1]] != starts[1:])
        run_start = np.maximum.accumulate(np.where(is_run_start, indices, 0))
        return starts[(indices - run_start) % 2 == 0]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
