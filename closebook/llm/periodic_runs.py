"""Detect word-level periodic runs (maximal repetitions) and collapse each to a single period.

Looping generated text, padding and copy-pasted lists all appear as runs. A run is a span of words
that is at least twice as long as its smallest period and cannot be extended in either direction.
Its first period always contains a position that is a multiple of the period. So for each period it
is enough to probe those positions with forward and backward longest common extension (LCE) queries
against the position one period later. All periods together take O(n log n) probes, each answered
in constant time regardless of the period or run length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.common_extensions import CommonExtensions
from closebook.llm.documents import select_id_and_text
from closebook.llm.ragged import Ragged
from closebook.llm.tasks import even_slices, make_text_udf
from closebook.llm.words import split_words

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "n_dropped": pa.int64(),
        "collapsed": pa.string(),
    }
)
_PROBE_BATCH_SIZE = 2**18


def find_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find and collapse all runs of at least `min_words` words in each document.

    Returns `doc_id`, `n_words`, `runs`, `n_dropped` and `collapsed` for each row. Words are split
    on ASCII whitespace, compared exactly and indexed from 0. A run is a struct of `start`, `length`
    and `period`, in words. Runs may overlap and are sorted by start, then period. `collapsed` drops
    every word that falls after the first period of a run and joins the rest with single spaces.
    `n_dropped` counts the dropped words.

    A null or empty text has no runs and collapses to "". A very long text is processed in a single
    task, using about 130 bytes per word. Duplicate rows and rows with a null id are each processed,
    other columns are dropped, and empty input returns no rows. No shuffle is needed.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    runs_udf = make_text_udf(
        lambda texts: describe_runs(texts, min_words), _FINDINGS_SCHEMA
    )
    findings = select_id_and_text(docs).select(
        "doc_id", runs_udf("text").alias("found")
    )
    return findings.select("doc_id", "found.*")


def summarise_runs(findings: DataFrame) -> DataFrame:
    """Return a compact summary of each `find_periodic_runs` row, for reports and corpus comparison.

    The summary has `n_runs`; the `start`, `length` and `period` of the longest run, with its number
    of periods in thousandths as `exponent_milli`; and SHA-256 digests of the runs (one
    "start,length,period" per line) and of the collapsed text. Ties for the longest run go to the
    first. The four longest-run columns are null if there are no runs.
    """

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *(run[name] for name in _RUN_TYPE.names)), F.lit("\n")
        )

    lengths = F.col("runs.length")
    longest = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    return findings.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def describe_runs(texts: pa.Array, min_words: int) -> list:
    """Compute the `find_periodic_runs` output columns, except `doc_id`, for a batch of texts."""
    words, distinct_words = split_words(texts)
    starts, lengths, periods = _maximal_runs(words, min_words)
    starts_by_text = Ragged(starts, np.searchsorted(starts, words.offsets))
    fields = [starts - words.offsets[starts_by_text.rows()], lengths, periods]
    runs = pa.ListArray.from_arrays(
        starts_by_text.offsets, pa.StructArray.from_arrays(fields, type=_RUN_TYPE)
    )

    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.values) + 1)[:-1]
        for positions in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts) == 0
    retained = Ragged.of_lengths(words.values[keep_mask], words.count(keep_mask))
    decoded = pa.ListArray.from_arrays(
        retained.offsets, distinct_words.cast(pa.string()).take(retained.values)
    )
    return [
        words.lengths,
        runs,
        words.lengths - retained.lengths,
        pc.binary_join(decoded, " "),
    ]


def _maximal_runs(words: Ragged, min_words: int) -> np.ndarray:
    """Return a 3-row array of run starts (indexes into `words.values`), lengths and periods.

    Runs are sorted by start, then period.
    """
    # Index the whole batch at once, prefixing each text with a unique sentinel symbol.
    sentinels = len(words.values) + np.arange(len(words))
    symbols = np.insert(words.values, words.offsets[:-1], sentinels)
    text_starts = words.offsets[:-1] + np.arange(1, len(words) + 1)
    forward = CommonExtensions(symbols)
    backward = CommonExtensions(symbols[::-1])

    span_batches = [np.zeros((3, 0), np.int64)]
    for positions, periods in _probe_batches(text_starts, words.lengths, min_words):
        matches = np.flatnonzero(symbols[positions] == symbols[positions + periods])
        positions = positions[matches]
        periods = periods[matches]
        left_lce = backward.lengths(
            len(symbols) - positions, len(symbols) - positions - periods
        )
        # Report each span only from the first probe position inside it.
        is_first = left_lce < _probe_stride(periods, min_words)
        positions = positions[is_first]
        periods = periods[is_first]
        left_lce = left_lce[is_first]
        match_lengths = left_lce + forward.lengths(positions, positions + periods)
        spans = np.array([positions - left_lce, match_lengths + periods, periods])
        span_batches.append(
            spans[:, match_lengths >= _probe_stride(periods, min_words)]
        )

    # Deduplicate: a run is also detected, with the same bounds, at multiples of its period.
    spans = np.unique(np.hstack(span_batches), axis=1)
    runs = spans[:, np.diff(spans[:2], prepend=-1).any(axis=0)]
    runs[0] -= np.searchsorted(text_starts, runs[0], "right")
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _probe_stride(periods: np.ndarray, min_words: int) -> np.ndarray:
    """Return how many words of the shortest qualifying run repeat one period later."""
    return np.maximum(periods, min_words - periods)


def _probe_batches(
    text_starts: np.ndarray, text_lengths: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe positions and their periods, covering every text and period."""
    n_periods = np.where(text_lengths >= min_words, text_lengths // 2, 0)
    starts_by_text = Ragged.of_lengths(np.repeat(text_starts, n_periods), n_periods)
    periods = starts_by_text.places() + 1
    strides = _probe_stride(periods, min_words)
    n_probes = (np.repeat(text_lengths, n_periods) - periods - 1) // strides + 1
    for batch in even_slices(
        np.concatenate([[0], np.cumsum(n_probes)]), _PROBE_BATCH_SIZE
    ):
        probes = Ragged.of_lengths(
            np.repeat(starts_by_text.values[batch], n_probes[batch]), n_probes[batch]
        )
        positions = probes.values + probes.places() * np.repeat(
            strides[batch], n_probes[batch]
        )
        yield positions, np.repeat(periods[batch], n_probes[batch])
