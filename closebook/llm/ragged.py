"""Ragged arrays (flat values plus row offsets) used by tasks to process batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> Self:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Self:
        """View the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms`, which is aligned with `values`, by row."""
        totals = np.zeros((len(self), *terms.shape[1:]), terms.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return totals

    def head(self, n_rows: int) -> Self:
        return type(self)(
            self.values[: self.offsets[n_rows]], self.offsets[: n_rows + 1]
        )

    def take(self, indices: np.ndarray) -> Self:
        starts = self.offsets[indices]
        return self.spans(starts, self.offsets[indices + 1] - starts)

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build a ragged array from arbitrary slices of `values`."""
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        source_indices = np.repeat(starts - offsets[:-1], lengths)
        source_indices += np.arange(len(source_indices))
        return type(self)(self.values[source_indices], offsets)

    def followed_by(self, other: Self) -> Self:
        return type(self)(
            np.concatenate([self.values, other.values]),
            np.concatenate([self.offsets, other.offsets[1:] + len(self.values)]),
        )

    def tally(self) -> tuple[Self, np.ndarray]:
        """Return each row's sorted distinct values and their counts. Values must fit in 32 bits."""
        keys, counts = np.unique(self.rows() << 32 | self.values, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(self) + 1) << 32)
        return type(self)(keys.astype(self.values.dtype), offsets), counts

    def to_binary(self) -> pa.Array:
        """Return one binary value per row. Spark transfers these much faster than arrays."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
