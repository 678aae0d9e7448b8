"""Per-text metrics for the quality rules, computed in batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.ragged import Ragged
from closebook.llm.scripts import count_letters
from closebook.llm.vocabularies import Vocabulary
from closebook.llm.words import is_word_byte, split_words

MEASURES_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "n_letters": pa.int64(),
        "script": pa.string(),
        "n_tokens": pa.int64(),
        "chars_per_token": pa.float64(),
        "fallback_share": pa.float64(),
        "token_entropy": pa.float64(),
    }
)
ENTROPY_WINDOW = 128
_SYMBOLS = "#*$%&|<>"


def measure_texts(texts: pa.Array, vocabulary: Vocabulary) -> list:
    """Compute the `MEASURES_SCHEMA` columns for a batch of texts."""
    words, distinct_words = split_words(texts)
    code_points = _code_points(texts)
    tokens = vocabulary.encode(texts)
    safe_token_counts = np.maximum(tokens.lengths, 1)
    return [
        words.lengths,
        code_points.count(is_word_byte(code_points.values)),
        code_points.count(
            np.isin(code_points.values, list(map(ord, _SYMBOLS)), kind="sort")
        ),
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        _repeated_words(words, len(distinct_words)),
        *count_letters(code_points),
        tokens.lengths,
        code_points.lengths / safe_token_counts,
        tokens.count(vocabulary.is_fallback[tokens.values]) / safe_token_counts,
        _token_entropy(tokens),
    ]


def _code_points(texts: pa.Array) -> Ragged:
    utf32_bytes = Ragged.of_binary(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(words: Ragged, n_distinct: int) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    ends = np.flatnonzero(words.places() >= 2)
    ngram_ids = words.rows()[ends]
    # An n-gram can only repeat if its prefix does, so each step prunes the candidates.
    for lag in (2, 1, 0):
        ngram_keys = ngram_ids * n_distinct + words.values[ends - lag]
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        ends = ends[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_trigram = np.zeros(len(words.values), bool)
    in_repeated_trigram[np.concatenate([ends, ends - 1, ends - 2])] = True
    return words.count(in_repeated_trigram)


def _token_entropy(tokens: Ragged) -> np.ndarray:
    """Return the mean entropy of the windows covering each text, normalized to [0, 1].

    Whole-text entropy grows with text length, while per-window entropy does not.
    """
    n_windows = -(-tokens.lengths // ENTROPY_WINDOW)
    windows = Ragged.of_lengths(np.repeat(tokens.lengths, n_windows), n_windows)
    sizes = np.minimum(windows.values, ENTROPY_WINDOW)
    starts = np.minimum(windows.places() * ENTROPY_WINDOW, windows.values - sizes)
    distinct_tokens, counts = tokens.spans(
        tokens.offsets[windows.rows()] + starts, sizes
    ).tally()
    entropy = np.log2(sizes) - distinct_tokens.sum(counts * np.log2(counts)) / sizes
    return windows.sum(entropy / np.log2(np.maximum(sizes, 2))) / np.maximum(
        n_windows, 1
    )
