"""Elias-Fano coding of non-decreasing integers, with sampled select (Vigna, 2013)."""

from typing import NamedTuple

import numpy as np

_SAMPLE_INTERVAL = 128
_ONE = np.uint64(1)


class EliasFano(NamedTuple):
    """``n`` non-decreasing values up to ``u``, stored in about ``2.25 + log2(u / n)`` bits each.

    The low bits of each value are packed in ``lows``. Value ``i`` sets bit ``i + its high part``
    of ``highs``, so finding the ``i``-th set bit recovers the high part. ``samples`` stores the
    position of every 128th set bit as a starting point for that search.
    """

    header: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing, possibly empty array of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not descend")
        size = len(values)
        width = max((int(values[-1]) // size).bit_length() - 1, 0) if size else 0
        low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & _ONE
        positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(size)
        high_bits = np.zeros(positions.max(initial=0) + 1, bool)
        high_bits[positions] = True
        samples = positions[::_SAMPLE_INTERVAL].astype(
            np.min_scalar_type(len(high_bits))
        )
        return cls(
            np.array([size, width]), _pack(low_bits.ravel()), _pack(high_bits), samples
        )

    @property
    def size(self) -> int:
        """The number of values."""
        return int(self.header[0])

    def select(self, indices: np.ndarray | list[int]) -> np.ndarray:
        """Decode only the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.size)):
            raise IndexError(f"there are {self.size} values")
        high = (self._set_bit_positions(indices) - indices).astype(np.uint64)
        return (high << np.uint64(self.header[1])) | self._low_parts(indices)

    def _set_bit_positions(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(
            self.samples[indices // _SAMPLE_INTERVAL].astype(np.int64), 64
        )
        word = self.highs[word_idx] & (~np.uint64(0) << shift.astype(np.uint64))
        to_skip = indices % _SAMPLE_INTERVAL
        while len(pending := np.flatnonzero(to_skip >= np.bitwise_count(word))):
            to_skip[pending] -= np.bitwise_count(word[pending])
            word_idx[pending] += 1
            word[pending] = self.highs[word_idx[pending]]
        bits = np.unpackbits(
            word.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        width = np.uint64(self.header[1])
        word_idx, shift = np.divmod(indices.astype(np.uint64) * width, np.uint64(64))
        next_word_bits = (self.lows[word_idx + _ONE] << _ONE) << (np.uint64(63) - shift)
        return ((self.lows[word_idx] >> shift) | next_word_bits) & (
            (_ONE << width) - _ONE
        )


def _pack(bits: np.ndarray) -> np.ndarray:
    """Pack bits into little-endian 64-bit words, padded to allow reading one word past the end."""
    packed = np.packbits(bits.astype(bool), bitorder="little")
    return np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
