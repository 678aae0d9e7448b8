"""A Bloom filter built on executors from a DataFrame of keys and probed in tasks with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PROBES = 7
_BYTES_PER_KEY = 64
# All bits for a key fall in one segment, so tasks can build segments independently.
_SEGMENT_BITS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter for 64-bit hash keys, backed by 2**n one-byte `cells`."""

    cells: np.ndarray

    @classmethod
    def empty(cls, keys: int, max_bytes: int) -> Self:
        """Create an empty filter sized to reject most absent keys in one lookup, memory permitting."""
        size_bits = min(
            (keys * _BYTES_PER_KEY).bit_length(), max_bytes.bit_length() - 1
        )
        return cls(np.zeros(1 << max(size_bits, _SEGMENT_BITS), np.uint8))

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int) -> Self:
        """Build a filter from the `key` column. The driver collects the filter, never the keys."""
        result = cls.empty(keys.count(), max_bytes)
        size = len(result.cells)
        segments = result.cells.reshape(-1, 1 << _SEGMENT_BITS)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_filter = cls(np.zeros(size, np.uint8))
            segment_ids = set()
            for batch in batches:
                partial_filter.add(batch["key"].to_numpy())
                segment_ids.update(batch["segment"].unique().to_pylist())
            for segment_id in segment_ids:
                cells = partial_filter.cells.reshape(-1, 1 << _SEGMENT_BITS)[segment_id]
                yield pa.record_batch(
                    {"segment": [segment_id], "cells": [cells.tobytes()]}
                )

        segment = F.shiftright(
            F.shiftrightunsigned("key", 32) * len(segments), 32
        ).cast("int")
        n_partitions = min(
            len(segments), keys.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = keys.select("key", segment.alias("segment")).repartitionById(
            n_partitions, "segment"
        )
        for segment_id, cells in partitioned_df.mapInArrow(
            build_segments, "segment long, cells binary"
        ).collect():
            segments[segment_id] = np.frombuffer(cells, np.uint8)
        return result

    def add(self, keys: np.ndarray) -> None:
        state = keys.view(np.uint64)
        positions = self._first_places(state)
        for _ in range(_PROBES):
            np.bitwise_or.at(self.cells, positions, _bit_masks(state))
            state, positions = _next_probe(state, positions)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indexes of keys present in the filter, including rare false positives."""
        positions = self._first_places(keys.view(np.uint64))
        candidates = np.flatnonzero(self.cells.take(positions) != 0)
        state = keys.view(np.uint64).take(candidates)
        positions = positions.take(candidates)
        for _ in range(_PROBES):
            hits = np.flatnonzero(self.cells.take(positions) & _bit_masks(state) != 0)
            candidates = candidates.take(hits)
            if not len(candidates):
                break
            state, positions = _next_probe(state.take(hits), positions.take(hits))
        return candidates

    def _first_places(self, state: np.ndarray) -> np.ndarray:
        return (state >> (65 - len(self.cells).bit_length())).view(np.int64)


def _bit_masks(state: np.ndarray) -> np.ndarray:
    return np.uint8(1) << ((state >> 20).astype(np.uint8) & 7)


def _next_probe(
    state: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    state = (state ^ state >> 32) * _MULTIPLIER
    return state, positions ^ (state >> (64 - _SEGMENT_BITS)).view(np.int64)
