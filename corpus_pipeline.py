"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES TARGET

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is materialized in the shared checkpoint directory, where the next stage reads it.

All stages process texts of any length without truncation and accept null ids and empty input.
Every stage except the last preserves its input columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from closebook import build_session
from closebook.llm.credentials import redact_credentials
from closebook.llm.decontamination import drop_leaks
from closebook.llm.near_duplicates import drop_near_duplicates
from closebook.llm.quality import drop_low_quality
from closebook.llm.queries import PIECE_VOCABULARY, packed_pieces, read_table
from closebook.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or tokenization outliers for their language.

    Null and empty texts count as too short, and texts exactly at a threshold are kept. A null
    `lang` is treated as a separate language. Duplicate rows are evaluated individually but counted
    once when computing the per-language bounds.
    """
    return drop_low_quality(docs, PIECE_VOCABULARY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their word 5-grams.

    Each cluster keeps the document with the smallest id, and rows with the same id and text are
    reduced to one. Rows with null or empty text, or a null id, are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    A copy with exactly 20% of its words edited still matches. Null and empty texts are kept,
    duplicate rows are all kept or all dropped, and an empty benchmark drops nothing.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and their associated values, and update `n_chars` if present.

    No rows are dropped, and duplicates are redacted individually. Null and empty texts are
    unchanged. Overlapping or adjacent spans are merged into a single mask.
    """
    return redact_credentials(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence chunk with its token ids.

    A null or empty text yields only the end-of-text token, and a long text is split into multiple
    chunks. Duplicate rows are packed individually, ties are broken by id and text, and other input
    columns are dropped.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequence chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="new folder for the pieces of the packed sequences"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.target)
