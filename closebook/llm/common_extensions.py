"""Longest common extension (LCE) queries over a sparse suffix array.

Suffixes are sampled with a difference cover: any two positions reach sampled positions at the same
small offset (Burkhardt and Kärkkäinen, 2003). Only the sampled suffixes are sorted. A query compares
symbols until both positions are sampled, then finishes with a range minimum query over the longest
common prefix (LCP) array (Puglisi and Turpin, 2008). No hashing is used, so results are exact.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every remainder modulo 31 is the difference of two of these six.
MODULUS, COVER = 31, (0, 1, 3, 8, 12, 18)


def _steps_to_samples() -> np.ndarray:
    """For each pair of remainders, compute the smallest offset that puts both in the cover."""
    remainders = np.arange(MODULUS)
    is_sampled = np.isin((remainders[:, None] + remainders) % MODULUS, COVER)
    return (is_sampled[:, None] & is_sampled).argmax(axis=2)


_STEPS = _steps_to_samples()
_COVERED_BEFORE = np.searchsorted(COVER, np.arange(MODULUS))


class CommonExtensions:
    """An LCE index over a sequence of integers from 0 to 2**31 - 1."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Pad with unique sentinel values so that no comparison runs out of bounds.
        padding = -1 - np.arange(2 * MODULUS)
        self._symbols = np.concatenate(
            [symbols, padding], dtype=np.int32, casting="unsafe"
        )
        period_starts = np.arange(len(symbols) // MODULUS + 1) * MODULUS
        self.samples = (period_starts[:, None] + COVER).ravel()
        prefix_ranks = self._name_prefixes()
        self._ranks = prefix_ranks[-1]
        self._minima = _sparse_table(self._neighbour_extensions(prefix_ranks))

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions."""
        steps = _STEPS[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, steps)
        matched = np.flatnonzero(lengths == steps)
        left_rank, right_rank = (
            self._rank_at(pos[matched] + steps[matched]) for pos in (left, right)
        )
        low = np.minimum(left_rank, right_rank)
        high = np.maximum(left_rank, right_rank)
        level = np.frexp(high - low)[1] - 1
        lcp = np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        lengths[matched] += lcp
        return lengths

    def _rank_at(self, sampled_positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(sampled_positions, MODULUS)
        return self._ranks[periods * len(COVER) + _COVERED_BEFORE[remainders]]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths by direct symbol comparison, capped at `limits`."""
        lengths = np.zeros(len(left), np.int64)
        active, step = np.flatnonzero(limits > 0), 0
        while len(active):
            active = active[
                self._symbols[left[active] + step]
                == self._symbols[right[active] + step]
            ]
            step += 1
            lengths[active] = step
            active = active[limits[active] > step]
        return lengths

    def _name_prefixes(self) -> list[np.ndarray]:
        """Rank sampled suffixes by their first 1, 2, 4, ... periods until all ranks are unique.

        A sampled position shifted by whole periods is also sampled, so prefix doubling needs no
        other suffixes.
        """
        prefixes = sliding_window_view(self._symbols, MODULUS)[self.samples]
        ranks = [_dense_ranks(prefixes.view(f"S{prefixes.itemsize * MODULUS}").ravel())]
        while ranks[-1].max() < len(self.samples) - 1:
            offset = len(COVER) << (len(ranks) - 1)
            rank_pairs = ranks[-1].astype(np.int64) << 32
            rank_pairs[:-offset] |= ranks[-1][offset:]
            ranks.append(_dense_ranks(rank_pairs))
        return ranks

    def _neighbour_extensions(self, ranks: list[np.ndarray]) -> np.ndarray:
        """Compute the LCP length of each sampled suffix and its successor in sorted order."""
        order = np.argsort(self._ranks)
        left, right = order[:-1].copy(), order[1:].copy()
        for level in reversed(range(len(ranks) - 1)):
            offset = (ranks[level][left] == ranks[level][right]) * (len(COVER) << level)
            left += offset
            right += offset
        tail = self._compare(
            self.samples[left], self.samples[right], np.full(len(left), MODULUS)
        )
        return self.samples[left] - self.samples[order[:-1]] + tail


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table whose entry `[k, i]` is `min(values[i : i + 2**k])`, where in bounds."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
