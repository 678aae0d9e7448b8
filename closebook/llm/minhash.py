"""Shingle sets and their MinHash signatures for tensored LSH banding.

Standard banding computes separate minhashes for every hash table. Tensoring computes two small
collections of half keys and uses each (left, right) pair as one table's key, so m x m tables need
only 2 x m half keys (Christiani, "Fast locality-sensitive hashing frameworks", 2019).
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from closebook.llm.ragged import Ragged
from closebook.llm.words import hash_ngrams, hash_words, mix_hashes, split_words

PARITY_WORDS = 16
SIGNATURE_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "half_keys": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
        "wide_parity": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least `percent`.
    Each half key combines `half_width` minhashes. Enough half keys are used that a pair exactly at
    the threshold collides in no table with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    half_width: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.half_width) < 1 or not 0 < self.percent <= 100:
            raise ValueError("widths must be positive, and percent between 1 and 100")
        if not 0 < self.miss_rate < 1:
            raise ValueError("miss_rate must lie between 0 and 1")

    @property
    def collection_size(self) -> int:
        """Number of half keys per side. A pair is missed if all keys on either side differ."""
        mismatch_prob = 1 - (self.percent / 100) ** self.half_width
        return (
            ceil(log(self.miss_rate / 2) / log(mismatch_prob)) if mismatch_prob else 1
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased word shingles. A text that is too short forms one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


def compute_signatures(texts: pa.Array, config: SimilarityConfig) -> list:
    """Compute the SIGNATURE_SCHEMA columns. Left half keys are even and right ones are odd.

    A parity sketch saturates once a set has more shingles than the sketch has bits. Such sets also
    get a `wide_parity` sketch, sized to the next power of two.
    """
    sets = _shingle_sets(texts, config.shingle_words)
    wide_words = 1 << np.frexp((sets.lengths - 1) // 64)[1].astype(np.int64)
    return [
        sets.lengths,
        [xxh3_128_digest(sets[row]) for row in range(len(sets))],
        _as_lists(_half_keys(sets, config)),
        _parity_sketches(sets, np.full(len(sets), PARITY_WORDS)),
        _parity_sketches(sets, wide_words * (wide_words > PARITY_WORDS)),
    ]


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    words = Ragged(hash_words(vocabulary)[word_ids.values], word_ids.offsets)
    is_complete = words.places() >= np.repeat(
        np.minimum(words.lengths, width) - 1, words.lengths
    )
    shingles = Ragged.of_lengths(
        mix_hashes(hash_ngrams(words, width)[is_complete]), words.count(is_complete)
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = (shingles.values != np.roll(shingles.values, 1)) | (
        shingles.places() == 0
    )
    return Ragged.of_lengths(shingles.values[is_first], shingles.count(is_first))


def _half_keys(sets: Ragged, config: SimilarityConfig) -> np.ndarray:
    n_half_keys = 2 * config.collection_size
    # Multiplying by an odd number permutes the hashes; each permutation gives one minhash.
    permutations = mix_hashes(
        np.arange(1, n_half_keys * config.half_width + 1, dtype=np.uint64)
    )
    permutations = (permutations.astype(np.uint32) | 1).reshape(n_half_keys, -1)
    hashes = (sets.values >> 32).astype(np.uint32)
    is_nonempty = sets.lengths > 0
    starts = sets.offsets[:-1][is_nonempty]
    keys = np.zeros((len(sets), n_half_keys), np.uint64)
    for key_index, multipliers in enumerate(permutations):
        key = np.full(len(starts), key_index << 32, np.uint64)
        for multiplier in multipliers:
            key = mix_hashes(key + np.minimum.reduceat(hashes * multiplier, starts))
        keys[is_nonempty, key_index] = key << 1 | key_index % 2
    return keys


def _parity_sketches(sets: Ragged, sketch_words: np.ndarray) -> pa.Array:
    """Build a parity sketch of `sketch_words` 64-bit words for each set.

    Each shingle flips one bit, so the Hamming distance of two sketches is a lower bound on the size
    of the sets' symmetric difference. XORing a sketch's two halves gives the half-size sketch.
    """
    offsets = np.concatenate([[0], np.cumsum(sketch_words)])
    rows = sets.rows()
    bit_positions = offsets[rows] * 64 + (
        sets.values.view(np.int64) & (sketch_words[rows] * 64 - 1)
    )
    flips = np.zeros(offsets[-1] * 64, np.uint8)
    np.add.at(flips, bit_positions[sketch_words[rows] > 0], np.uint8(1))
    return pa.ListArray.from_arrays(offsets, np.packbits(flips & 1).view(np.int64))


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.view(np.int64).ravel(), matrix.shape[1]
    )
