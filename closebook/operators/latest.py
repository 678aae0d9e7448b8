"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` value for each key.

    Ties are broken deterministically by the remaining columns in order (descending, nulls last).
    Using an aggregate lets partial aggregation reduce hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name != order_col and name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(order_col, *value_cols)).alias("_latest")
    )
    return latest.select(
        [name if name in keys else f"_latest.{name}" for name in df.columns]
    )
