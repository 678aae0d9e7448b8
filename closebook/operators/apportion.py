"""Pro rata allocation of integer amounts, with shares that sum exactly to the total."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.money import WHOLE_UNITS_TYPE
from closebook.operators.ordering import with_running_total

# total * weight can overflow 38-digit decimal precision, so process totals eight digits at a time.
_DIGIT_BASE = 10**8
_DIGIT_PLACES = (_DIGIT_BASE**2, _DIGIT_BASE, 1)
_WEIGHT_TYPE = "decimal(28,4)"


def apportion(
    df: DataFrame, keys: Sequence[str], part: str, total: str, weight: str, share: str
) -> DataFrame:
    """Add a `share` column allocating each group's integer `total` by positive `weight`.

    Each part gets its truncated cumulative share minus that of the previous part, so shares are
    deterministic, sum exactly to the total and have a rounding error below 1. Totals may have up to
    24 digits. Each group is processed in a single task, so `part` should have low cardinality.
    """
    window = Window.partitionBy(*keys).orderBy(part)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result = _with_cumulative_share(
        df, total, F.sum(weight).over(window), F.sum(weight).over(full_window)
    )
    allocated = F.col("_worth") - F.lag("_worth", default=0).over(window)
    return result.select(*df.columns, allocated.cast(WHOLE_UNITS_TYPE).alias(share))


def apportion_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    part_cols: Sequence[str],
    total: str,
    weight: str,
    share: str,
) -> DataFrame:
    """Allocate like `apportion`, for groups of any size. `df` should be materialized."""
    cum_weight = F.col("running_total")
    total_weight = F.col("group_total")
    result = with_running_total(df, keys, part_cols, weight)
    result = _with_cumulative_share(
        result, total, cum_weight - F.col(weight), total_weight
    )
    result = _with_cumulative_share(
        result.withColumnRenamed("_worth", "_earlier"), total, cum_weight, total_weight
    )
    allocated = F.col("_worth") - F.col("_earlier")
    return result.select(*df.columns, allocated.cast(WHOLE_UNITS_TYPE).alias(share))


def _with_cumulative_share(
    df: DataFrame, total: str, cum_weight: Column, total_weight: Column
) -> DataFrame:
    """Add `_worth`, the integer part of `total * cum_weight / total_weight`, by long division."""
    result = df.withColumns(
        {
            "_running": cum_weight.cast(_WEIGHT_TYPE),
            "_overall": total_weight.cast(_WEIGHT_TYPE),
            "_worth": F.lit(0).cast(WHOLE_UNITS_TYPE),
            "_rest": F.lit(0).cast(_WEIGHT_TYPE),
        }
    )
    base = F.lit(_DIGIT_BASE).cast("decimal(9,0)")
    for place in _DIGIT_PLACES:
        lower_digits = F.col(total) % Decimal(place * _DIGIT_BASE)
        digit = _integer_divide(lower_digits, F.lit(place)).cast("decimal(8,0)")
        dividend = F.col("_rest") * base + digit * F.col("_running")
        quotient = F.col("_worth") * base + _integer_divide(dividend, F.col("_overall"))
        leading_zeros = F.when(F.abs(total) < place, 0)
        result = result.withColumns(
            {
                "_worth": leading_zeros.otherwise(quotient.cast(WHOLE_UNITS_TYPE)),
                "_rest": leading_zeros.otherwise(dividend % F.col("_overall")),
            }
        )
    return result


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
