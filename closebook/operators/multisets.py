"""Multiset table diffs: full rows are compared with null-safe equality, and duplicates count.

A diff consists of distinct rows with a signed count in `COUNT_DELTA_COLUMN`, so a row that was
added a billion times is stored, shuffled and joined only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.names import quote_identifiers
from closebook.operators.joins import anti_join, semi_join
from closebook.operators.pruning import BloomFilter

COUNT_DELTA_COLUMN = "added_copies"


def diff_rows(old_df: DataFrame, new_df: DataFrame, bucket_expr: Column) -> DataFrame:
    """Return the distinct rows whose count changed, with new minus old in `COUNT_DELTA_COLUMN`.

    Most rows are unchanged between extracts. To avoid shuffling them, row hashes are first summed
    into a checksum per bucket, and only buckets whose checksums differ are compared row by row.
    `bucket_expr` should group rows that are stored together. Any expression gives the same result,
    unless the 64-bit hashes happen to cancel out.
    """
    columns = quote_identifiers(new_df.columns)
    added = new_df.select(*columns, F.lit(1))
    removed = old_df.select(*columns, F.lit(-1))
    deltas = (
        added.union(removed)
        .toDF(*new_df.columns, COUNT_DELTA_COLUMN)
        .withColumn("_section", bucket_expr)
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    changed_buckets = (
        deltas.groupBy("_section")
        .agg(F.sum(row_hash * F.col(COUNT_DELTA_COLUMN)).alias("difference"))
        .where(F.col("difference") != 0)
    )
    return (
        BloomFilter(changed_buckets, "_section")
        .sift(deltas)
        .groupBy(columns)
        .agg(F.sum(COUNT_DELTA_COLUMN).alias(COUNT_DELTA_COLUMN))
        .where(F.col(COUNT_DELTA_COLUMN) != 0)
    )


def apply_row_diff(
    df: DataFrame, changes: DataFrame, tile_rows: int = 100_000
) -> DataFrame:
    """Apply the row inserts and deletes in `changes` to `df`.

    Evaluating the result fails if more copies of a row are deleted than exist, since the diff must
    then belong to another table. Rows are replicated in batches of at most `tile_rows` copies.
    """
    row_struct = F.struct(*quote_identifiers(df.columns)).alias("row")
    df = df.select(row_struct)
    changes = changes.select(row_struct, COUNT_DELTA_COLUMN)
    removed = changes.where(F.col(COUNT_DELTA_COLUMN) < 0)
    net_count = F.sum(COUNT_DELTA_COLUMN)
    count_error = F.raise_error(
        F.concat(F.lit("too few copies to remove: "), F.to_json("row"))
    )
    row_counts = (
        semi_join(df, removed, "row")
        .select("row", F.lit(1).alias(COUNT_DELTA_COLUMN))
        .union(changes)
        .groupBy("row")
        .agg(
            F.when(net_count < 0, count_error)
            .otherwise(net_count)
            .alias(COUNT_DELTA_COLUMN)
        )
    )
    return (
        anti_join(df, removed, "row")
        .union(_replicate_rows(row_counts, tile_rows))
        .select("row.*")
    )


def _replicate_rows(row_counts: DataFrame, tile_rows: int) -> DataFrame:
    remaining_count = F.explode(
        F.sequence(F.col(COUNT_DELTA_COLUMN), F.lit(1), F.lit(-tile_rows))
    )
    return (
        row_counts.where(F.col(COUNT_DELTA_COLUMN) > 0)
        .select("row", remaining_count.alias("to_make"))
        .repartition(
            row_counts.sparkSession.sparkContext.defaultParallelism, "row", "to_make"
        )
        .select(
            F.explode(
                F.array_repeat("row", F.least("to_make", F.lit(tile_rows)).cast("int"))
            )
        )
    )
