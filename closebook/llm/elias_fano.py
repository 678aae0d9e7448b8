"""Elias-Fano coding: stores `n` sorted integers up to `u` in about 2 + log2(u / n) bits each.

Each value's low bits are stored verbatim. Its high bits are stored in unary: value `i` sets bit
`high + i` of a bit vector, so finding the `i`-th set bit ("select") recovers the value.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

# Header fields: value count, low bits per value, and size of the high-bit vector in bytes.
_HEADER_FORMAT = "<IBI"
# Sampling interval for set-bit positions, so a select only scans from the preceding sample.
_SELECT_STRIDE = 256
# The high-bit vector uses under three bits per value, so this limit keeps positions within 32 bits.
MAX_VALUES = 2**30


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    select_samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode non-decreasing unsigned integers. Empty input and duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if len(values) > MAX_VALUES or np.any(values[1:] < values[:-1]):
            raise ValueError(f"expected up to {MAX_VALUES} values in ascending order")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_width = max(mean_gap.bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_width, dtype=np.uint64) & 1).astype(
            bool
        )
        set_bits = (values >> low_width).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(set_bits.max(initial=-1) + 1, bool)
        highs[set_bits] = True
        samples = set_bits[::_SELECT_STRIDE].astype("<u4")
        return cls(len(values), low_width, _pack_bits(lows), _pack_bits(highs), samples)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        size, low_width, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        low_bytes = -(-size * low_width // 8)
        body = np.frombuffer(data, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        lows, highs, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(size, low_width, lows, highs, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.size, self.low_width, len(self.highs))
        return b"".join([header, self.lows, self.highs, self.select_samples])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at positions [start, stop) without decoding the rest."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(
                f"positions {start} to {stop} are not among {self.size} values"
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        highs = (self._select_ones(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        lows = _unpack_bits(self.lows, start * self.low_width, stop * self.low_width)
        lows = lows.reshape(stop - start, self.low_width).astype(np.uint64)
        return highs << self.low_width | (
            lows << np.arange(self.low_width, dtype=np.uint64)
        ).sum(1)

    def _select_ones(self, start: int, stop: int) -> np.ndarray:
        sample_idx, offset = divmod(start, _SELECT_STRIDE)
        next_samples = self.select_samples[-(-stop // _SELECT_STRIDE) :]
        low = int(self.select_samples[sample_idx])
        high = int(next_samples[0]) if len(next_samples) else len(self.highs) * 8
        return (
            np.flatnonzero(_unpack_bits(self.highs, low, high))[offset:][: stop - start]
            + low
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    aligned_bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return aligned_bits[start % 8 :][: stop - start]
