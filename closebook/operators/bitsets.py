"""Bitset encoding for sets of small integers, such as a statement's line numbers.

Lines are numbered per statement, so nearly all of a statement's lines fit into one 64-bit word.
Packing them before a shuffle makes the two largest tables several times smaller. The encoding is
lossless for any integers, and a very large statement is distributed across many blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMN = "_block"


def pack_bitsets(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Pack `input_col` into an `output_col` bitset per key and 64-value block (`BLOCK_COLUMN`)."""
    bit = F.expr(f"shiftleft(1L, CAST({input_col} & 63 AS INT))")
    return df.groupBy(*keys, F.shiftright(input_col, 6).alias(BLOCK_COLUMN)).agg(
        F.bit_or(bit).alias(output_col)
    )


def intersect_bitsets(left: str, right: str) -> Column:
    """Return the intersection of two bitset columns from the same block, or 0 if disjoint."""
    return F.col(left).bitwiseAND(F.col(right))
