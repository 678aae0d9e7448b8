"""Executor-side helpers for finding approximate matches of items in a batch of texts.

One edit changes at most q word q-grams, so every match shares a minimum number of q-grams with its
item within a short span (the q-gram lemma; Jokinen and Ukkonen, 1991). This filter has no false
negatives and is applied twice: windows are embedded only where some item could match, and an item's
edit distance is computed only where that item could match.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from closebook.llm import cgk
from closebook.llm.edit_distance import substring_distance
from closebook.llm.key_filter import KeyFilter
from closebook.llm.lexicon import Lexicon
from closebook.llm.ragged import Ragged
from closebook.llm.words import hash_ngrams, mix_hashes, extract_terms


class TermHasher:
    """Converts texts to the 64-bit hashes of their terms."""

    def __call__(self, texts: pa.Array) -> Ragged:
        return self._lexicon.encode(texts)

    @cached_property
    def _lexicon(self) -> Lexicon:
        def hash_terms(pieces: list[str]) -> Ragged:
            hashes = [
                [xxh3_64_intdigest(t.encode()) - 2**63 for t in extract_terms(p)]
                for p in pieces
            ]
            return Ragged.of_lists(hashes, np.int64)

        return Lexicon(hash_terms, np.int64)


@dataclass(frozen=True)
class KeyScheme:
    """Generates LSH keys. `tables` maps each window width used by the items to its LSH tables."""

    edit_percent: int
    tables: Mapping[int, tuple[cgk.LshTable, ...]]

    def item_keys(self, items: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (item index, window key) pairs as a 2 x N array, and the n-gram keys."""
        widths = cgk.window_widths(items.lengths, self.edit_percent)
        window_keys = [np.zeros((2, 0), np.int64)]
        ngram_keys = [np.zeros(0, np.int64)]
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            item_idx, keys = cgk.item_keys(items.take(rows), width, self.tables[width])
            window_keys.append([rows[item_idx], keys])
            ngram_keys.append(self._run_keys(items.take(rows), width))
        return np.hstack(window_keys), np.unique(np.concatenate(ngram_keys))

    def text_keys(self, texts: Ragged, key_filter: KeyFilter) -> Ragged:
        """Return each text's distinct window keys that pass the Bloom filter of item keys."""
        pairs = [np.zeros((2, 0), np.int64)]
        for width, tables in self.tables.items():
            ngram_ends = key_filter.passing(self._run_keys(texts, width))
            lengths = cgk.item_lengths(width, self.edit_percent)
            lows, highs = find_candidate_spans(
                ngram_ends, texts.offsets, lengths, self.edit_percent
            )
            spans = Ragged.of_lengths(np.repeat(lows, highs - lows), highs - lows)
            window_starts = spans.values + spans.places()
            pairs.append(
                cgk.window_keys(texts, window_starts, tables, key_filter.passing)
            )
        rows, keys = cgk.distinct_pairs(pairs)
        return Ragged(keys, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def _run_keys(self, words: Ragged, width: int) -> np.ndarray:
        """Return the key of the n-gram ending at each word, salted with the window width."""
        ngram_size = _choose_ngram_size(
            cgk.item_lengths(width, self.edit_percent), self.edit_percent
        )
        return mix_hashes(_ngram_hashes(words, ngram_size) + np.uint64(width)).view(
            np.int64
        )


def item_edit_distances(
    text: np.ndarray, items: Iterable[np.ndarray], edit_percent: int
) -> list[int]:
    """Return each item's substring edit distance to `text`, or -1 if it exceeds the edit limit."""
    doc = Ragged.of_lengths(text, [len(text)])
    index_cache = {}
    distances = []
    for item in items:
        lengths = np.array([len(item)])
        max_edits = len(item) * edit_percent // 100
        ngram_size = _choose_ngram_size(lengths, edit_percent)
        if ngram_size not in index_cache:
            hashes = _ngram_hashes(doc, ngram_size)
            index_cache[ngram_size] = np.sort(hashes), Ragged(
                np.argsort(hashes), doc.offsets
            )
        sorted_hashes, positions = index_cache[ngram_size]
        item_hashes = np.unique(
            _ngram_hashes(Ragged.of_lengths(item, lengths), ngram_size)
        )
        left, right = (
            np.searchsorted(sorted_hashes, item_hashes, side)
            for side in ("left", "right")
        )
        ngram_ends = np.sort(positions.spans(left, right - left).values)
        best = max_edits + 1
        for low, high in find_candidate_spans(
            ngram_ends, doc.offsets, lengths, edit_percent
        ).T:
            if (
                best := min(
                    best, substring_distance(item.tolist(), text[low:high].tolist())
                )
            ) == 0:
                break
        distances.append(best if best <= max_edits else -1)
    return distances


def find_candidate_spans(
    ngram_ends: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, edit_percent: int
) -> np.ndarray:
    """Return a 2 x N array of span bounds covering every match of items with these `lengths`.

    `ngram_ends` holds the sorted end positions of item n-grams in texts that start at `offsets`.
    """
    ngram_size = _choose_ngram_size(lengths, edit_percent)
    candidates = [np.zeros((2, 0), np.int64)]
    max_spans = lengths + lengths * edit_percent // 100
    for max_span, min_shared in zip(
        max_spans, _min_shared_ngrams(lengths, edit_percent, ngram_size), strict=True
    ):
        ends = ngram_ends[min_shared - 1 :]
        starts = ngram_ends[: len(ends)] - (ngram_size - 1)
        within_span = np.flatnonzero(ends - starts < max_span)
        starts = starts[within_span]
        ends = ends[within_span]
        rows = np.searchsorted(offsets, ends, "right") - 1
        bounds = np.clip(
            [ends + 1 - max_span, starts + max_span], offsets[rows], offsets[rows + 1]
        )
        candidates.append(_merged(bounds[:, starts >= offsets[rows]]))
    return _merged(np.hstack(candidates))


def _min_shared_ngrams(
    lengths: np.ndarray, edit_percent: int, ngram_size: int
) -> np.ndarray:
    return lengths - ngram_size + 1 - ngram_size * (lengths * edit_percent // 100)


def _choose_ngram_size(lengths: np.ndarray, edit_percent: int) -> int:
    """Return the largest n <= 3 for which every match retains at least length / 8 n-grams."""
    return next(
        n
        for n in (3, 2, 1)
        if all(8 * _min_shared_ngrams(lengths, edit_percent, n) >= lengths)
    )


def _ngram_hashes(words: Ragged, ngram_size: int) -> np.ndarray:
    return hash_ngrams(Ragged(words.values.view(np.uint64), words.offsets), ngram_size)


def _merged(bounds: np.ndarray) -> np.ndarray:
    if bounds.shape[1] < 2:
        return bounds
    starts, ends = np.sort(bounds)
    is_disjoint = starts[1:] >= ends[:-1]
    return np.array(
        [starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]]
    )
