"""Exact decimal arithmetic.

Stored amounts have scale 4 and exchange rates have scale 6, so converted amounts have scale 10.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,4)"
CONVERTED_TOTAL_TYPE = "decimal(38,10)"
WHOLE_UNITS_TYPE = "decimal(25,0)"

# Spark drops a decimal place to make room for the carry when it adds two 38-digit numbers.
_OPERAND_TYPE = "decimal(37,10)"


@cache
def converted(name: str = "amount") -> Column:
    """Convert the amount in column `name` to home currency using the row's `fx_rate`."""
    return F.col(name) * F.col("fx_rate")


def sum_money(amount: Column | str) -> Column:
    """Sum stored amounts, ignoring nulls. Returns 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_converted(amount: Column | str) -> Column:
    """Sum converted amounts, ignoring nulls. Returns 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(CONVERTED_TOTAL_TYPE)


def add_totals(left: Column, right: Column) -> Column:
    """Add two totals, preserving all ten decimal places."""
    return left.cast(_OPERAND_TYPE) + right.cast(_OPERAND_TYPE)


def subtract_totals(left: Column, right: Column) -> Column:
    """Subtract `right` from `left`, preserving all ten decimal places."""
    return left.cast(_OPERAND_TYPE) - right.cast(_OPERAND_TYPE)


def round_to_whole_units(amount: Column) -> Column:
    """Round `amount` to the whole units used by ledger measures, with ties away from zero."""
    return amount.cast(WHOLE_UNITS_TYPE)
