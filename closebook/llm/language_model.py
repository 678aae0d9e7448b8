"""Stupid-backoff scores (Brants et al., "Large language models in machine translation", 2007).

No pretrained model is required. For each order, documents are exploded into rows of n-gram hashes.
Spark aggregates these into a hash-partitioned count table and joins it back to the exploded rows.
The counts are then regrouped by document to compute scores. All counts are exact, and there are no
hot keys: even the most frequent n-gram has only one row per few megabytes of text.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm import ngram_chunks
from closebook.llm.tasks import (
    repartition_groups_round_robin,
    map_documents,
    releasing_shuffles,
)
from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_SERIAL_BITS = 33


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    chunk_bytes: int = 2**22,
    passes: int = 3,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_backoffs`, `n_unseen`, `log10_score` and `perplexity` per row.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's prefix and multiplied by `backoff` for each longer n-gram that is unknown. Unseen
    words use 1 / (total words + 1) instead of the count ratio. Text is lowercased and split on
    ASCII whitespace, and n-grams are identified by 64-bit hashes.

    Counts come from `corpus`. If it is omitted, each document is scored against all other rows of
    `docs` (leave-one-out), since any text would look fluent under its own counts.

    The shuffle data for one order is several times the size of the text, so its hashes are counted
    and joined in `passes`, each releasing its disk space before the next. This does not affect the
    result. Each task holds its partition of the count table, so configure one shuffle partition
    per 100 MB.

    Null texts and texts without words get a score of 0 and a null perplexity. Long texts are not
    truncated. Duplicate rows count towards each other's corpus. Rows with a null id are scored
    normally, extra columns are ignored, and empty input returns an empty result.
    """
    if min(order, passes) < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and passes must be positive, and backoff above 0 and at most 1"
        )
    chunks = _build_chunks(docs, chunk_bytes, is_scored=True, is_counted=corpus is None)
    if corpus is not None:
        chunks = chunks.union(
            _build_chunks(corpus, chunk_bytes, is_scored=False, is_counted=True)
        )
    # Materialize so that chunk ids and contents are stable across later stages and retries.
    chunks = materialize(
        chunks.withColumn("id", F.monotonically_increasing_id()), "word-chunks"
    )
    counted_words = F.col("n_words") * F.col("is_counted").cast("long")
    partition_id = F.shiftright("id", _SERIAL_BITS)
    row_index = F.col("id") % 2**_SERIAL_BITS
    stats = chunks.select(F.sum(counted_words), F.count("*"), F.max(row_index) + 1)
    corpus_words, chunk_count, max_per_partition = stats.fillna(0).first()
    chunks = chunks.withColumn(
        "chunk", (partition_id * max_per_partition + row_index).cast("int")
    )

    def group_by_chunk(rows: DataFrame) -> GroupedData:
        # A single chunk is too small to justify the overhead of its own Python task.
        return repartition_groups_round_robin(
            rows, "chunk", min(chunk_count + 1, _shuffle_partitions(rows))
        ).groupBy("chunk")

    with releasing_shuffles(docs.sparkSession):
        counts_by_order = [_corpus_counts_by_chunk(chunks, order=1, share=0, shares=1)]
        for n in range(2, order + 1):
            # Nearly all unigrams occur elsewhere, so using them to prune bigrams is not worthwhile.
            input_chunks = (
                chunks
                if n == 2
                else _with_lower_order_counts(chunks, counts_by_order[-1])
            )
            pass_counts = [
                _corpus_counts_by_chunk(input_chunks, n, shard, passes)
                for shard in range(passes)
            ]
            counts_by_order.append(reduce(DataFrame.union, pass_counts))

    def score_group(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        return ngram_chunks.score_chunk(
            chunk.to_pylist()[0], counts, corpus_words, order, backoff
        )

    return (
        group_by_chunk(chunks.where("is_scored"))
        .cogroup(group_by_chunk(reduce(DataFrame.union, counts_by_order)))
        .applyInArrow(score_group, from_arrow_schema(ngram_chunks.SCORE_SCHEMA))
        .withColumn("perplexity", F.pow(10, -F.try_divide("log10_score", "n_words")))
    )


def _build_chunks(
    docs: DataFrame, chunk_bytes: int, is_scored: bool, is_counted: bool
) -> DataFrame:
    chunks = map_documents(
        docs, ngram_chunks.make_chunk, ngram_chunks.CHUNK_SCHEMA, chunk_bytes
    )
    return chunks.withColumns(
        {"is_scored": F.lit(is_scored), "is_counted": F.lit(is_counted)}
    )


def _corpus_counts_by_chunk(
    chunks: DataFrame, order: int, share: int, shares: int
) -> DataFrame:
    """Return the corpus counts for one shard of each scored chunk's n-grams of the given order."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_struct_array():
                yield ngram_chunks.explode_ngrams(chunk.as_py(), order, share, shares)

    ngrams = chunks.drop("doc_ids").mapInArrow(
        explode_batches, from_arrow_schema(ngram_chunks.NGRAM_SCHEMA)
    )
    # Written to prevent predicate pushdown, so that both sides of the join reuse one shuffle.
    needs_total = F.least(F.col("place") + 1, F.col("total") - F.col("count")) > 0
    totals = (
        _with_counts(ngrams, are_words=order == 1)
        .where(needs_total)
        .select("place", "total")
        .mapInArrow(
            ngram_chunks.bundle_totals, from_arrow_schema(ngram_chunks.BUNDLE_SCHEMA)
        )
        .groupBy("chunk")
        .applyInArrow(
            ngram_chunks.gather_totals, from_arrow_schema(ngram_chunks.TOTALS_SCHEMA)
        )
    )
    return materialize(totals, "ngram-totals").withColumn("order", F.lit(order))


def _with_counts(ngrams: DataFrame, are_words: bool) -> DataFrame:
    """Join n-grams to their total counts, keeping only those that occur in multiple chunks.

    Most unigrams repeat, so they are pre-aggregated before their own shuffle and use a skew-safe
    join. Most longer n-grams are unique, so the aggregation and the join reuse a single shuffle.
    """
    is_shared = F.count("*") > 1
    if not are_words:
        ngrams = ngrams.repartition(_shuffle_partitions(ngrams), "ngram")
        # The aggregation and the join reuse the shuffle only if they read the same columns.
        is_shared = F.min("place") < F.max("place")
    counts = (
        ngrams.groupBy("ngram")
        .agg(F.sum("count"), is_shared)
        .toDF("ngram", "total", "is_shared")
        .where("is_shared")
    )
    # Spark estimates sizes from before the explode, so use join hints to prevent a broadcast.
    if are_words:
        return skew_safe_join(ngrams, counts.hint("merge"), "ngram")
    return ngrams.join(counts.hint("shuffle_hash"), "ngram")


def _with_lower_order_counts(chunks: DataFrame, totals: DataFrame) -> DataFrame:
    lower_order = F.collect_list(F.struct(totals.columns)).alias("shorter")
    return chunks.join(
        totals.groupBy("chunk").agg(lower_order).hint("merge"), "chunk", "left"
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
