"""Word tokenization and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from closebook.llm.ragged import Ragged

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Scripts written without spaces, where each character is treated as a term.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TERM_PATTERN = regex.compile(rf"[^\W_{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]")


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on whitespace and dictionary-encode the words.

    Returns each text's word indices and the dictionary of distinct words.
    """
    text = Ragged.of_binary(texts)
    in_word = is_word_byte(text.values)
    mid_word = np.zeros(len(in_word) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    words = Ragged.of_lengths(text.values[in_word], ends + 1 - starts).to_binary()
    encoded = words.dictionary_encode()
    return (
        Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, text.offsets)),
        encoded.dictionary,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def extract_terms(text: str) -> list[str]:
    """Extract case-folded alphanumeric terms, ignoring punctuation."""
    return _TERM_PATTERN.findall(text.casefold())


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(_MIX_MULTIPLIERS[0])
    hashes = (hashes ^ hashes >> 27) * np.uint64(_MIX_MULTIPLIERS[1])
    return hashes ^ hashes >> 31


def hash_ngrams(word_hashes: Ragged, ngram_size: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each word.

    N-grams at the start of a text are truncated to the words available.
    """
    text_starts = word_hashes.offsets[:-1][word_hashes.lengths > 0]
    hashes = word_hashes.values
    for _ in range(ngram_size - 1):
        prefix_hashes = np.roll(mix_hashes(hashes), 1)
        prefix_hashes[text_starts] = 0
        hashes = prefix_hashes + word_hashes.values
    return hashes
