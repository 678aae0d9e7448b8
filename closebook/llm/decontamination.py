"""Finds benchmark items in documents, allowing for word substitutions, insertions and deletions.

1. The executors embed the items' windows and store their LSH keys in an index of any size. Only a
   size-bounded Bloom filter of those keys is broadcast.
2. One pass over the corpus embeds its item-sized windows and keeps the keys that pass the filter.
3. These keys are joined to the index to find candidate items for each document.
4. Each candidate is verified using the exact word-level edit distance of the whole item.

The window width is the length of the item's shortest possible copy, rounded down to one of
`cgk.WINDOW_WIDTHS`, and several overlapping windows cover each item. Case and punctuation are
ignored, and words are compared by 64-bit hash. Only documents that match an item's key are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.cgk import WINDOW_WIDTHS, build_lsh_tables, window_widths
from closebook.llm.documents import row_key, sanitize_text, drop_flagged_rows
from closebook.llm.item_copies import KeyScheme, TermHasher, item_edit_distances
from closebook.llm.key_filter import KeyFilter
from closebook.llm.lexicon import PIECE_BATCH_BYTES
from closebook.llm.ragged import Ragged
from closebook.llm.tasks import broadcast, byte_slices, record_batch, make_text_udf
from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize

_WORDS_SCHEMA = pa.schema({"words": pa.binary(), "item_words": pa.int64()})
_INDEX_SCHEMA = pa.schema({"item": pa.int64(), "key": pa.int64()})
_KEYS_SCHEMA = pa.schema({"keys": pa.list_(pa.int64())})
_ITEM_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    An item has leaked if it occurs in a text after editing at most `edit_percent` of its words.
    Copies with that many edits are found with probability `recall` for any edit type, and exact
    copies are always found. `filter_bytes` caps the broadcast filter's size and does not affect
    results. Allow a kilobyte per item, or false positives will cause more keys to be shuffled.
    """

    edit_percent: int = 20
    recall: float = 0.95
    filter_bytes: int = 2**26

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent <= 30 and 0 < self.recall < 1):
            raise ValueError(
                "edit_percent must be from 0 to 30, and recall between 0 and 1"
            )

    def scheme(self, item_lengths: np.ndarray) -> KeyScheme:
        """Build a key scheme with the LSH tables required for these item lengths."""
        widths = np.unique(window_widths(item_lengths, self.edit_percent)).tolist()
        tables = {
            width: build_lsh_tables(width, self.edit_percent, self.recall)
            for width in widths
        }
        return KeyScheme(self.edit_percent, tables)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the `row` key, `item_id`, `edits` and `item_words` for each item found in a document.

    `edits` is the minimum edit distance between the whole item and any span of the text, regardless
    of their lengths. `benchmark` must have `item_id` and `text` columns. Every item with at least
    one word is searched for; use `item_words` to filter out those short enough to match by chance.
    Items with identical texts are reported separately. For items with the same id, or a null id,
    only the closest match is reported.
    """
    hasher = broadcast(docs.sparkSession, TermHasher())
    hashed_items = materialize(_hash_items(benchmark, hasher), "benchmark-items")
    items = hashed_items.select("item", "words").distinct()
    # Longer items all use the widest window, so cap the length to collect only a few values.
    lengths = hashed_items.select(
        F.least("item_words", F.lit(2 * WINDOW_WIDTHS[-1]))
    ).distinct()
    scheme = search.scheme(lengths.toArrow()[0].to_numpy())

    index = materialize(_build_index(items, scheme), "benchmark-index")
    candidate_docs = _find_candidate_docs(
        docs, scheme, KeyFilter.of(index, search.filter_bytes), hasher
    )
    # Spark's size estimate ignores the rows added by explode, so prevent a broadcast join.
    keys = candidate_docs.select("row", F.explode("keys").alias("key")).hint("merge")
    pairs = skew_safe_join(keys, index.dropna(), "key").select("row", "item").distinct()
    candidate_items = (
        skew_safe_join(pairs, items, "item")
        .groupBy("row")
        .agg(F.collect_list(F.struct("item", "words")).alias("candidates"))
    )
    leaks = _verify_candidates(
        skew_safe_join(candidate_docs, candidate_items, "row"),
        hasher,
        search.edit_percent,
    )
    return (
        skew_safe_join(leaks, hashed_items, "item")
        .groupBy("row", "item_id")
        .agg(F.min(F.struct("edits", "item_words")).alias("closest"))
        .select("row", "item_id", "closest.*")
    )


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` and closest match from `find_leaks`.

    Ties are broken by longest item, then by smallest id. Null or empty texts are never flagged, and
    an empty benchmark flags nothing. Long texts are searched in full. Duplicate rows and rows with
    a null id each get a result. Other columns are ignored, and empty input produces an empty
    result.
    """
    closest = F.min(F.struct("edits", -F.col("item_words"), "item_id", "item_words"))
    leaks_by_row = (
        find_leaks(docs, benchmark, search)
        .groupBy("row")
        .agg(F.count("*").alias("n_items"), closest.alias("closest"))
    )
    return (
        docs.select(row_key(docs).alias("row"))
        .join(leaks_by_row, "row", "left")
        .select(
            "row.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            *["closest.item_id", "closest.edits", "closest.item_words"],
        )
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    min_words: int = 1,
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item of at least `min_words` words.

    Null and empty texts are kept, and long texts are searched in full. Duplicate rows are kept or
    dropped together, even if their id is null. All columns are preserved, regardless of name. Empty
    input produces an empty result, and an empty benchmark drops nothing.
    """
    leaks = find_leaks(docs, benchmark, search)
    return drop_flagged_rows(docs, leaks.where(F.col("item_words") >= min_words))


def _hash_items(benchmark: DataFrame, hasher: Broadcast) -> DataFrame:
    """Return each `item_id` with its hashed `words`, word count and content hash (`item`)."""

    def hash_terms(texts: pa.Array) -> list:
        words = hasher.value(texts)
        return [words.to_binary(), words.lengths]

    hashed = make_text_udf(hash_terms, _WORDS_SCHEMA).asNondeterministic()(
        sanitize_text()
    )
    return (
        benchmark.select(F.col("item_id").cast("long"), hashed.alias("hashed"))
        .select("item_id", "hashed.*", F.xxhash64("hashed.words").alias("item"))
        .where(F.col("item_words") > 0)
        .distinct()
    )


def _build_index(items: DataFrame, scheme: KeyScheme) -> DataFrame:
    """Build an inverted index from window `key` to `item`. Keys of word runs have a null `item`."""

    def index_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch["words"], _ITEM_BATCH_BYTES):
                words = Ragged.of_binary(batch["words"][rows], np.int64)
                (item_indices, keys), run_keys = scheme.item_keys(words)
                yield record_batch(
                    _INDEX_SCHEMA, [batch["item"][rows].take(item_indices), keys]
                )
                yield record_batch(_INDEX_SCHEMA, [pa.nulls(len(run_keys)), run_keys])

    partitioned = items.repartition(items.sparkSession.sparkContext.defaultParallelism)
    return partitioned.mapInArrow(index_items, from_arrow_schema(_INDEX_SCHEMA))


def _find_candidate_docs(
    docs: DataFrame, scheme: KeyScheme, key_filter: KeyFilter, hasher: Broadcast
) -> DataFrame:
    """Return the `row` key, `text` and matching `keys` of documents with a key in `key_filter`."""
    broadcast_filter = broadcast(docs.sparkSession, key_filter)

    def find_matching_keys(texts: pa.Array) -> list:
        keys = scheme.text_keys(hasher.value(texts), broadcast_filter.value)
        return [pa.ListArray.from_arrays(keys.offsets, keys.values)]

    # Mark the UDF nondeterministic, or Spark would push down the filter and evaluate it twice.
    keys_udf = make_text_udf(
        find_matching_keys, _KEYS_SCHEMA, PIECE_BATCH_BYTES
    ).asNondeterministic()
    texts = docs.select(row_key(docs), sanitize_text()).toDF("row", "text")
    with_keys = texts.withColumn("keys", keys_udf("text")["keys"])
    candidate_docs = materialize(with_keys.where(F.size("keys") > 0), "leak-suspects")
    broadcast_filter.unpersist()
    return candidate_docs


def _verify_candidates(
    candidate_docs: DataFrame, hasher: Broadcast, edit_percent: int
) -> DataFrame:
    """Return `row`, `item` and `edits` for the `candidates` that match within the edit limit."""

    def compute_distances(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        distances = []
        for rows in byte_slices(texts):
            words = hasher.value(texts[rows])
            for row, items in enumerate(candidates[rows]):
                items = (np.frombuffer(item, np.int64) for item in items.as_py())
                distances.append(item_edit_distances(words[row], items, edit_percent))
        return pa.array(distances, pa.list_(pa.int32()))

    distance_udf = F.arrow_udf(compute_distances, "array<int>").asNondeterministic()
    edits = distance_udf("text", "candidates.words").alias("edits")
    with_edits = candidate_docs.select("row", "candidates.item", edits)
    return with_edits.select("row", F.inline(F.arrays_zip("item", "edits"))).where(
        "edits >= 0"
    )
