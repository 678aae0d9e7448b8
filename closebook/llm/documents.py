"""Helpers for reading document DataFrames and joining operator results back to their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import skew_safe_join
from closebook.operators.pruning import BloomFilter
from closebook.sources.scratch import materialize


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_key(docs: DataFrame) -> Column:
    """Build a join key from `doc_id` and a text hash, which disambiguates duplicate or null ids."""
    text_hash = F.xxhash64(sanitize_text(docs["text"]))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def drop_flagged_rows(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose key is in the `row` column of `flagged`, keeping all columns.

    The flagged keys grow with the corpus and cannot be broadcast, but a Bloom filter of them can.
    It rules out most rows map-side, so only possible matches are shuffled for the anti join. The
    trade-off is that `docs` is scanned twice.
    """
    keys = materialize(flagged.select("row").distinct(), "unwanted-rows")
    bloom_filter = BloomFilter(keys, "row")
    keyed_docs = _to_keyed_structs(docs)
    false_positives = bloom_filter.sift(keyed_docs).join(
        keys.hint("merge"), "row", "left_anti"
    )
    return bloom_filter.rejects(keyed_docs).union(false_positives).select("document.*")


def join_deduplicated_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join `keys` to one row of `docs` per `row` key, returned as the `document` struct.

    If duplicates differ in other columns, keep the one whose JSON representation sorts first.
    """
    first_doc = F.min_by("document", F.to_json("document")).alias("document")
    return (
        skew_safe_join(_to_keyed_structs(docs), keys, "row")
        .groupBy(keys.columns)
        .agg(first_doc)
    )


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs), F.struct("*")).toDF("row", "document")
