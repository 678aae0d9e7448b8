"""Skew-safe lag, lead, running totals and exact quantiles within groups of any size.

A window function processes a whole group in one task. These operators first sample a few rows per
shuffle partition as range boundaries, so a group is split into slices in proportion to its size,
and small groups are rarely split at all. The window then runs per slice, and the small amount of
data needed across slice boundaries is broadcast.

Rows must be unique on their key and order columns. The input is read up to three times, so it
should be cheap to compute, materialized, or the direct output of a shuffle, which Spark reuses.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICES_PER_PARTITION = 4


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a struct `name` with the `order_by` columns of the group's previous row, or null."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        _assign_range_slices(df, keys, order_by)
        .withColumn(name, F.get("_cuts", F.col("_slice") - 1))
        .drop("_cuts")
        .withColumn(
            name, F.coalesce(F.lag(F.struct(*order_by)).over(slice_window), name)
        )
        .drop("_slice")
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a struct `name` with the `order_by` columns of the group's next row, or null."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        _assign_range_slices(df, keys, order_by, cut_opens_slice=True)
        .withColumn(name, F.get("_cuts", "_slice"))
        .drop("_cuts")
        .withColumn(
            name, F.coalesce(F.lead(F.struct(*order_by)).over(slice_window), name)
        )
        .drop("_slice")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `running_total`, the cumulative sum of the non-null `value_col`, and `group_total`.

    If `keys` is empty, all rows form one group.
    """
    if not keys:
        # Always 0. A literal would be constant-folded, leaving the joins below without a join key.
        single_group = df.withColumn("_group", F.hash(*order_by) % 1)
        return with_running_total(single_group, ["_group"], order_by, value_col).drop(
            "_group"
        )

    sliced = _assign_range_slices(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.where(F.col("_cuts").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            *keys,
            "_slice",
            F.sum(value_col).over(preceding_slices).alias("_before"),
            F.sum(value_col).over(group_window).alias("_overall"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summed = (
        sliced.drop("_cuts")
        .withColumns(
            {
                "_so_far": F.sum(value_col).over(running_window),
                "_in_slice": F.sum(value_col).over(slice_window),
            }
        )
        .join(F.broadcast(slice_offsets), [*keys, "_slice"], "left")
    )
    # Reserve one digit of precision, or Spark would reduce the scale when adding the two sums.
    sum_type = dict(summed.dtypes)["_so_far"].replace("decimal(38,", "decimal(37,")
    offset = F.coalesce("_before", F.lit(0)).cast(sum_type)
    return summed.select(
        *df.columns,
        (offset + F.col("_so_far").cast(sum_type)).alias("running_total"),
        F.coalesce("_overall", "_in_slice").alias("group_total"),
    )


def with_adjacent_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_before` and `<col>_after`: the previous and next non-null values in the group."""

    def build_adjacent_exprs(
        partition_cols: Sequence[str],
        sort_cols: Sequence[str],
        last_suffix: str,
        first_suffix: str,
    ) -> dict:
        preceding = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sides = [("before", last_suffix, F.asc), ("after", first_suffix, F.desc)]
        return {
            f"{col}_{side}": F.last(col + suffix, True).over(
                preceding.orderBy(*map(sort_fn, sort_cols))
            )
            for side, suffix, sort_fn in sides
            for col in value_cols
        }

    sliced = _assign_range_slices(df, keys, order_by)
    boundary_aggs = [
        agg_fn(col, F.when(F.col(col).isNotNull(), F.struct(*order_by))).alias(
            col + suffix
        )
        for agg_fn, suffix in [(F.max_by, "_last"), (F.min_by, "_first")]
        for col in value_cols
    ]
    fallback_exprs = build_adjacent_exprs(keys, ["_slice"], "_last", "_first")
    cross_slice_values = (
        sliced.where(F.col("_cuts").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*boundary_aggs)
        .select(
            *keys,
            "_slice",
            *[expr.alias(f"_{name}") for name, expr in fallback_exprs.items()],
        )
    )
    return (
        sliced.drop("_cuts")
        .withColumns(build_adjacent_exprs([*keys, "_slice"], order_by, "", ""))
        .join(F.broadcast(cross_slice_values), [*keys, "_slice"], "left")
        .select(
            *df.columns,
            *[F.coalesce(name, f"_{name}").alias(name) for name in fallback_exprs],
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    count: str,
) -> DataFrame:
    """Return one row per group, with its row count in column `count` and a column per quantile.

    The quantile for probability p is the value at 1-based rank ceil(p * row count) in ascending
    order. Rows with a null key or value are ignored, and duplicate rows are allowed.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    for name in (*keys, value_col):
        value_counts = value_counts.where(F.col(name).isNotNull())
    rank = F.col("running_total")
    size = F.col("group_total")
    quantiles = [
        F.min(
            F.when(rank * p.denominator >= size * p.numerator, F.col(value_col))
        ).alias(name)
        for name, p in probabilities.items()
    ]
    ranked = with_running_total(value_counts, keys, [value_col], "_rows")
    return ranked.groupBy(*keys).agg(F.max(size).alias(count), *quantiles)


def _assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cut_opens_slice: bool = False,
) -> DataFrame:
    """Add `_cuts`, the group's sorted range boundaries or null, and the row's `_slice` index.

    A boundary is the last row of its slice, or the first if `cut_opens_slice` is set.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_boundaries = num_partitions * _SLICES_PER_PARTITION - 1
    row_hash = F.xxhash64(*df.columns)
    sort_key = F.struct(*order_by)
    boundaries = (
        df.groupBy(F.pmod(row_hash, F.lit(max_boundaries)).alias("_lot"))
        .agg(*[F.min_by(name, row_hash).alias(name) for name in (*keys, *order_by)])
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    sliced = df.join(F.broadcast(boundaries), list(keys), "left").withColumn(
        "_slice", F.lit(0)
    )
    # Unroll the binary search so that it stays within whole-stage codegen.
    slice_index = F.col("_slice")
    for bit in reversed(range(max_boundaries.bit_length())):
        boundary = F.get("_cuts", slice_index + (2**bit - 1))
        is_after = boundary <= sort_key if cut_opens_slice else boundary < sort_key
        sliced = sliced.withColumn(
            "_slice", slice_index + F.when(is_after, 2**bit).otherwise(0)
        )
    return sliced
