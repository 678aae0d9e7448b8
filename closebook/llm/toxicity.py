"""Toxicity scoring with a factorization machine over the hashed terms of full texts.

Unlike a linear model, it can learn that two terms are harmful together but harmless apart, such as
an insult and the mention of a group. Term prefixes are also used as features, so the model
generalizes to word forms that are missing from the training data.

Each text is covered by overlapping windows and gets the maximum window score. This prevents a long
text from diluting a toxic passage, and limits feature interactions to nearby terms.
"""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from closebook.llm.documents import select_id_and_text, sanitize_text
from closebook.llm.factorization import TrainingConfig, Examples, FactorizationMachine
from closebook.llm.lexicon import Lexicon
from closebook.llm.ragged import Ragged
from closebook.llm.tasks import broadcast, byte_slices, make_text_udf
from closebook.llm.words import extract_terms
from closebook.sources.scratch import materialize

_STEM_LETTERS = 4
# About 80 words. Consecutive windows overlap by half.
_WINDOW_FEATURES = 128
_WINDOW_BATCH_SIZE = 2**11
_SCORE_SCHEMA = pa.schema({"score": pa.float64()})
_BATCH_BYTES = 2**21


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    class_rows: int = 10_000,
    class_bytes: int = 2**24,
    buckets: int = 2**20,
    descent: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    The model is fitted on a hash-based sample of at most `class_rows` texts and `class_bytes` of
    text per class. Texts are deduplicated and never truncated. An id with both labels counts as
    toxic, and null labels are ignored. If either class is missing, all texts get the same score.

    Labels are document-level and don't locate the toxic passage, so an initial model is fitted on
    full texts, and the final model on each text's highest-scoring window under the initial model.
    """
    labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    non_toxic, toxic = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(class_rows)
        for label in (0, 1)
    )
    candidates = (
        select_id_and_text(docs)
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .dropDuplicates(["doc_id"])
        .select(F.xxhash64("text", "toxic").alias("draw"), "doc_id", "toxic", "text")
    )
    sample = _collect_within_budget(
        materialize(candidates, "toxicity-sample"), class_bytes
    )
    texts = sample["text"].combine_chunks()
    hasher = _TermHasher(buckets)
    batches = [hasher.of(texts[rows]) for rows in (slice(0), *byte_slices(texts))]

    def fit(passages: Iterable[Ragged]) -> FactorizationMachine:
        columns = [
            (rows.values, rows.lengths, values)
            for rows, values in map(_build_examples, passages)
        ]
        features, lengths, values = map(np.concatenate, zip(*columns))
        examples = Examples(Ragged.of_lengths(features, lengths), values)
        return FactorizationMachine.fit(
            examples, sample["toxic"].to_numpy(), buckets, descent
        )

    initial_model = fit(batches)
    return fit(
        _select_highest_scoring_windows(features, initial_model)[0]
        for features in batches
    )


def with_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a toxicity `score` in [0, 1] to every row, based only on its text and without a shuffle.

    Null or empty texts are scored by the model's bias alone. Long texts get their highest window
    score, wherever that window is. Duplicate rows are scored separately, and empty input returns an
    empty DataFrame. Other columns pass through, but an existing `score` column is overwritten.
    """
    broadcast_model = broadcast(
        docs.sparkSession, (model, _TermHasher(len(model.weights)))
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        worker_model, hasher = broadcast_model.value
        return [_select_highest_scoring_windows(hasher.of(texts), worker_model)[1]]

    score_struct = make_text_udf(score_batch, _SCORE_SCHEMA, _BATCH_BYTES)(
        sanitize_text()
    )
    return docs.withColumn("score", score_struct["score"])


def _select_highest_scoring_windows(
    features: Ragged, model: FactorizationMachine
) -> tuple[Ragged, np.ndarray]:
    """Return the features and score of each text's highest-scoring window."""
    stride = _WINDOW_FEATURES // 2
    n_windows = np.maximum(-(-features.lengths // stride) - 1, 1)
    windows = Ragged.of_lengths(np.repeat(features.lengths, n_windows), n_windows)
    sizes = np.minimum(windows.values, _WINDOW_FEATURES)
    text_indices = windows.rows()
    starts = features.offsets[text_indices] + np.minimum(
        windows.places() * stride, windows.values - sizes
    )
    scores = np.empty(len(starts))
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        scores[batch] = model.predict(
            _build_examples(features.spans(starts[batch], sizes[batch]))
        )
    top_indices = np.lexsort((scores, text_indices))[windows.offsets[1:] - 1]
    return features.spans(starts[top_indices], sizes[top_indices]), scores[top_indices]


def _build_examples(passages: Ragged) -> Examples:
    """Build L2-normalized vectors from the square roots of relative feature frequencies."""
    features, counts = passages.tally()
    frequencies = counts / np.repeat(passages.lengths, features.lengths)
    return Examples(features, np.sqrt(frequencies).astype(np.float32))


class _TermHasher:
    """Converts texts to hashed term and stem features, in word order."""

    def __init__(self, buckets: int) -> None:
        self._buckets = buckets

    def of(self, texts: pa.Array) -> Ragged:
        return self._lexicon.encode(texts)

    @cached_property
    def _lexicon(self) -> Lexicon:
        def encode_pieces(pieces: list[str]) -> Ragged:
            return Ragged.of_lists(list(map(self._features, pieces)), np.uint32)

        return Lexicon(encode_pieces, np.uint32)

    def _features(self, piece: str) -> list[int]:
        terms = extract_terms(piece)
        stems = [
            f"{term[:_STEM_LETTERS]}-" for term in terms if len(term) > _STEM_LETTERS
        ]
        return [
            xxh32_intdigest(feature.encode()) % self._buckets
            for feature in terms + stems
        ]


def _collect_within_budget(candidates: DataFrame, class_bytes: int) -> pa.Table:
    """Collect each class's distinct texts in hash order, skipping any that overflow its budget."""
    remaining_bytes = [class_bytes, class_bytes]
    selected = {}
    sizes = candidates.select(
        "draw", "doc_id", "toxic", F.octet_length("text")
    ).collect()
    for sample_hash, doc_id, label, size in sorted(sizes):
        if sample_hash not in selected and size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected[sample_hash] = doc_id
    ids = pa.table({"doc_id": pa.array(selected.values(), pa.int64())})
    sample = candidates.join(
        F.broadcast(candidates.sparkSession.createDataFrame(ids)), "doc_id"
    )
    return sample.toArrow().sort_by("draw")
