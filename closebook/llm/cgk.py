"""Locality-sensitive hashing (LSH) of word windows under edit distance.

The CGK embedding is a random walk over a window. Each step emits the current word, and a random bit
for that step and word decides whether to advance. Two walks misaligned by an edit drift until they
realign, so a small edit distance becomes a small Hamming distance (Chakraborty, Goldenberg and
Koucký, 2016). Sampling a few steps of the embedding then gives an LSH key (Zhang and Zhang,
"EmbedJoin", 2017).

Walks and tables depend only on the window width, so each window is embedded once regardless of the
number of items. Words are represented as signed 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np

from closebook.llm.ragged import Ragged
from closebook.llm.words import mix_hashes

WINDOW_WIDTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)
# Walk 0 advances at every step. Its n-gram key guarantees that exact copies are found.
_STRAIGHT, _STRAIGHT_WORDS = 0, 6
_TABLES_PER_WALK = 2
_WINDOWS_PER_ITEM = 5
_MERGING_STEPS = (4, 12, 32)
_WINDOW_BATCH_SIZE = 2**14
_PROBES = 500


class LshTable(NamedTuple):
    """The parameters of one LSH table: a walk number and the steps to sample."""

    walk: int
    steps: tuple[int, ...]


class Walk:
    """A CGK embedding of the windows at ascending `starts`, run for a given number of steps.

    Walkers that reach the same position never diverge, so they are merged periodically. With one
    walker starting at every word, only about one in five remains after 32 steps.
    """

    def __init__(
        self, number: int, words: np.ndarray, starts: np.ndarray, steps: int
    ) -> None:
        self._written, self._places = [], []
        self._merged, self._latest_starts = {}, []
        positions = starts
        for step, multiplier in enumerate(walk_multipliers(number, steps)):
            if step in _MERGING_STEPS:
                is_last = np.append(positions[:-1] != positions[1:], True)
                self._merged[step] = np.cumsum(is_last) - is_last
                last_indices = np.flatnonzero(is_last)
                positions = positions.take(last_indices)
                starts = starts.take(last_indices)
            emitted = words.take(positions, mode="clip")
            emitted *= multiplier
            self._written.append(emitted)
            self._places.append(positions)
            self._latest_starts.append(starts)
            positions = (
                positions + 1 if number == _STRAIGHT else positions - (emitted >> 63)
            )

    def keys(self, steps: tuple[int, ...]) -> np.ndarray:
        """Return an LSH key for each walker that remains at the first of `steps`."""
        keys = self._written[steps[-1]]
        for later, earlier in pairwise(reversed(steps)):
            for merge_map in reversed(self._merges(earlier, later)):
                keys = keys.take(merge_map)
            keys = keys + self._written[earlier]
        return keys

    def trace(self, walkers: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
        """Return a row of the walkers' latest starts, then a row of positions for each of `steps`.

        `walkers` contains indices into the result of `keys`.
        """
        rows = [self._latest_starts[steps[0]][walkers], self._places[steps[0]][walkers]]
        for earlier, later in pairwise(steps):
            for merge_map in self._merges(earlier, later):
                walkers = merge_map[walkers]
            rows.append(self._places[later][walkers])
        return np.array(rows)

    def _merges(self, earlier: int, later: int) -> list[np.ndarray]:
        return [
            merge_map
            for step, merge_map in self._merged.items()
            if earlier < step <= later
        ]


def walk_multipliers(walk: int, steps: int) -> np.ndarray:
    """Return an odd pseudorandom multiplier for each step of a walk.

    A step emits the word hash times its multiplier, and advances if the product is negative.
    """
    seeds = np.arange(1, steps + 1, dtype=np.uint64) + np.uint64(walk << 32)
    return (mix_hashes(seeds) | 1).view(np.int64)


def window_widths(lengths: np.ndarray, edit_percent: int) -> np.ndarray:
    """For each item length, return the widest window that fits in its shortest allowed copy."""
    min_lengths = lengths - lengths * edit_percent // 100
    return np.take(
        WINDOW_WIDTHS, np.searchsorted(WINDOW_WIDTHS, min_lengths, "right") - 1
    )


def item_lengths(width: int, edit_percent: int) -> np.ndarray:
    """Return the item lengths below `3 * width` that use this window width.

    Longer items can be treated as concatenations of segments with these lengths.
    """
    lengths = np.arange(width, 3 * width)
    return lengths[window_widths(lengths, edit_percent) == width]


def item_keys(items: Ragged, width: int, tables: Iterable[LshTable]) -> np.ndarray:
    """Compute `window_keys` for overlapping windows that fully cover each item."""
    slack = items.lengths - width
    counts = np.minimum(
        slack + 1, np.maximum(_WINDOWS_PER_ITEM, 4 * slack // width + 2)
    )
    windows = Ragged.of_lengths(np.repeat(items.offsets[:-1], counts), counts)
    rows = windows.rows()
    starts = (
        windows.values
        + windows.places() * slack[rows] // np.maximum(counts - 1, 1)[rows]
    )
    return window_keys(items, starts, tables)


def window_keys(
    texts: Ragged,
    starts: np.ndarray,
    tables: Iterable[LshTable],
    select_indices: Callable[[np.ndarray], np.ndarray] = lambda keys: np.arange(
        len(keys)
    ),
) -> np.ndarray:
    """Compute the distinct LSH keys of the windows at `starts`, filtered by `select_indices`.

    The result has two rows: text indices and keys. A key is valid only if its sampled positions are
    distinct and its walk stays within one text.
    """
    by_walk = groupby(sorted(tables), key=lambda table: table.walk)
    steps_by_walk = {
        number: [table.steps for table in group] for number, group in by_walk
    }

    def iter_pairs(batch_starts: np.ndarray) -> Iterator[np.ndarray]:
        for number, sampled_steps in steps_by_walk.items():
            walk = Walk(
                number, texts.values, batch_starts, max(map(max, sampled_steps)) + 1
            )
            for steps in sampled_steps:
                keys = walk.keys(steps)
                selected = select_indices(keys)
                trace = walk.trace(selected, steps)
                rows = np.searchsorted(texts.offsets, trace[0], "right") - 1
                is_valid = (trace[-1] < texts.offsets[rows + 1]) & (
                    trace[1:-1] < trace[2:]
                ).all(0)
                yield np.array([rows, keys[selected]])[:, is_valid]

    offsets = range(0, len(starts), _WINDOW_BATCH_SIZE)
    return distinct_pairs(
        distinct_pairs(iter_pairs(starts[i : i + _WINDOW_BATCH_SIZE])) for i in offsets
    )


def distinct_pairs(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate, sort and deduplicate the (text index, key) pairs in `chunks`."""
    pairs = np.hstack([np.zeros((2, 0), np.int64), *chunks])
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    return pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]


def build_lsh_tables(
    width: int, edit_percent: int, recall: float
) -> tuple[LshTable, ...]:
    """Build enough LSH tables to reach the target `recall` for items with this window `width`.

    Walks are added until recall on synthetic probes meets the target with a margin of two standard
    errors. Probes use the maximum number of edits, at the length with the highest edit rate.
    Deletions, insertions and substitutions must each reach the target separately, without the
    exact-match walk.
    """
    tables = [LshTable(_STRAIGHT, tuple(range(min(width, _STRAIGHT_WORDS))))]
    lengths = item_lengths(width, edit_percent)
    length = lengths[np.argmax(lengths * edit_percent // 100 / lengths)]
    if not (edits := length * edit_percent // 100):
        return tuple(tables)

    rng = np.random.default_rng(width)
    items, copies, edit_types = _generate_probes(length, edits, rng)
    max_misses = max(
        _PROBES * (1 - recall) - 2 * np.sqrt(_PROBES * recall * (1 - recall)), 0
    )
    for walk in count(_STRAIGHT + 1):
        new_tables = [
            LshTable(walk, _sample_steps(width, rng)) for _ in range(_TABLES_PER_WALK)
        ]
        tables += new_tables
        indexed_keys = item_keys(items, width, new_tables)[1]
        rows, keys = window_keys(copies, np.arange(len(copies.values)), new_tables)
        missed = np.setdiff1d(np.arange(len(items)), rows[np.isin(keys, indexed_keys)])
        items = items.take(missed)
        copies = copies.take(missed)
        edit_types = edit_types[missed]
        if np.bincount(edit_types, minlength=1).max() <= max_misses:
            return tuple(tables)


def _sample_steps(width: int, rng: np.random.Generator) -> tuple[int, ...]:
    """Draw a stratified sample of steps from a walk, which averages two steps per word."""
    num_samples = 2 if width < 4 else 3 if width < 6 else 4
    bin_edges = np.linspace(0, 2 * width, num_samples + 1).astype(int)
    return tuple(rng.integers(bin_edges[:-1], bin_edges[1:]).tolist())


def _generate_probes(length: int, edits: int, rng: np.random.Generator) -> tuple:
    """Return random items, copies with `edits` random edits of one type each, and those types."""
    items = rng.integers(-(2**63), 2**63, size=(3 * _PROBES, length))
    noise = rng.integers(-(2**63), 2**63, size=items.shape)
    is_edited = rng.permuted(
        np.broadcast_to(np.arange(length) < edits, items.shape), axis=1
    )
    edit_types = np.arange(len(items)) % 3
    deletes = (edit_types != 1)[:, None]
    inserts = (edit_types != 0)[:, None]
    mask = np.stack([is_edited & inserts, ~(is_edited & deletes)], axis=2)
    copies = Ragged.of_lengths(
        np.stack([noise, items], axis=2)[mask], mask.sum(axis=(1, 2))
    )
    return Ragged.of_lengths(items.ravel(), [length] * len(items)), copies, edit_types
