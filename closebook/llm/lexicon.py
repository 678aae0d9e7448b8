"""Encodes texts piece by piece, caching the encoding of each distinct piece.

Text is split before every space or line feed that follows a non-whitespace character, and between
a letter and certain punctuation marks. No token spans such a boundary, so concatenating the tokens
of the pieces gives the tokens of the whole text. Most pieces in a corpus are duplicates, and a
cache lookup is far cheaper than tokenising.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.ragged import Ragged

PIECE_BATCH_BYTES = 6 * 2**20
PUNCTUATION = ',.;:!?)]}"#$%&*'
_CACHE_BYTES = 2**23


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def _white_space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that may end a whitespace character."""
    endings = np.zeros((256, 256), bool)
    endings[:, : ord(" ") + 1] = True
    # SentencePiece also treats U+2581 as a space.
    for character in ["\u2581", *filter(str.isspace, map(chr, range(0x80, 0x10000)))]:
        endings[tuple(character.encode()[-2:])] = True
    return endings


_ENDS_WHITE_SPACE = _white_space_endings()


def balanced_batches(
    text: Ragged, batch_bytes: int, punctuation: str
) -> Iterator[np.ndarray]:
    """Yield the byte offsets of safe split points, in batches of roughly equal byte size.

    Each batch starts where the previous one ended. A batch covers many short texts or part of a
    long one, and exceeds `batch_bytes` by at most one piece.
    """
    data, batch_start = text.values, 0
    edges = np.linspace(0, len(data), -(-len(data) // batch_bytes) + 1, dtype=np.int64)
    is_letter = _byte_lookup_table(ascii_letters)
    is_punctuation = _byte_lookup_table(punctuation)
    can_start_piece = _byte_lookup_table(" \n" + punctuation).tobytes()
    for low, high in pairwise(edges + 1):
        candidate_mask = data[low:high].tobytes().translate(can_start_piece)
        positions = np.flatnonzero(np.frombuffer(candidate_mask, bool)) + low
        prev_bytes = data[positions - 1]
        is_boundary = np.zeros(high - low, bool)
        is_boundary[positions - low] = np.where(
            is_punctuation[data[positions]],
            is_letter[prev_bytes],
            ~_ENDS_WHITE_SPACE[data[positions - 2], prev_bytes],
        )
        is_boundary[
            text.offsets[(text.offsets >= low) & (text.offsets < high)] - low
        ] = True
        boundaries = np.concatenate([[batch_start], np.flatnonzero(is_boundary) + low])
        if len(boundaries) > 1:
            yield boundaries
            batch_start = boundaries[-1]


class Lexicon:
    """Caching text encoder built on `encode_pieces`, which maps each piece in a list to its ids.

    The cache size is bounded. On overflow it retains the earliest pieces, which tend to include
    the frequent ones. Cache contents never affect the result.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Ragged],
        dtype: type,
        batch_bytes: int = PIECE_BATCH_BYTES,
        punctuation: str = PUNCTUATION,
        remembered_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._translate = encode_pieces
        self._batch_bytes = batch_bytes
        self._marks = punctuation
        self._remembered_bytes = remembered_bytes
        self._pieces = Ragged.of_lists([], np.uint8)
        self._numbers = Ragged.of_lists([], dtype)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the encoded length of each text without materializing its ids."""
        return sum(
            (counts for _, counts in self._look_up(texts)),
            np.zeros(len(texts), np.int64),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a sequence of ids."""
        parts = [self._numbers.values[:0].copy()]
        lengths = np.zeros(len(texts), np.int64)
        for cache_indices, counts in self._look_up(texts):
            parts.append(self._numbers.take(cache_indices).values)
            lengths += counts
        return Ragged.of_lengths(np.concatenate(parts), lengths)

    def _look_up(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's cache indices and the number of ids it adds to each text."""
        text = Ragged.of_binary(texts)
        for boundaries in balanced_batches(text, self._batch_bytes, self._marks):
            start, end = boundaries[0], boundaries[-1]
            pieces = Ragged(text.values[start:end], boundaries - start).to_binary()
            pieces = pieces.dictionary_encode()
            cache_indices = self._entries(pieces.dictionary)[pieces.indices.to_numpy()]
            indices_by_text = Ragged(
                cache_indices, np.searchsorted(boundaries[:-1], text.offsets)
            )
            yield cache_indices, indices_by_text.sum(
                self._numbers.lengths[cache_indices]
            )

    def _entries(self, distinct_pieces: pa.Array) -> np.ndarray:
        if len(self._pieces.values) > self._remembered_bytes:
            n_retained = np.searchsorted(
                self._pieces.offsets[1:], self._remembered_bytes * 3 // 4
            )
            self._pieces, self._numbers = self._pieces.head(
                n_retained
            ), self._numbers.head(n_retained)
        # Build the hash table on the batch's pieces, which are the smaller side.
        batch_indices = (
            pc.index_in(self._pieces.to_binary(), distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._pieces) + np.arange(
                len(cache_misses)
            )
            new_pieces = distinct_pieces.take(cache_misses).cast(pa.large_string())
            encoded = self._translate(
                new_pieces.to_numpy(zero_copy_only=False).tolist()
            )
            self._numbers = self._numbers.followed_by(encoded)
            self._pieces = self._pieces.followed_by(Ragged.of_binary(new_pieces))
        return cache_indices
