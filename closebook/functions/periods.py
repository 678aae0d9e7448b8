"""Helpers for monthly accounting periods, represented as `yyyyMM` strings.

Time filters compare the raw column with literals so that they can be pushed down to the scan.
"""

import re
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"
# Source date format: yyyy/MM/dd, with an optional time of day.
_TEXT_DATE_PATTERN = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def first_day(period: str) -> date:
    """Return the first day of `period`. Raises ValueError if the period is malformed."""
    if not isinstance(period, str) or not re.fullmatch(_PERIOD_PATTERN, period):
        raise ValueError(
            f"a period is written yyyyMM, such as '201912'; got {period!r}"
        )
    return date(int(period[:4]), int(period[4:]), 1)


def last_day(period: str) -> date:
    """Return the last day of `period`."""
    return first_day(shift_period(period, 1)) - timedelta(days=1)


def shift_period(period: str, months: int) -> str:
    """Shift `period` forward by `months`, or backward if `months` is negative."""
    start = first_day(period)
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return f"{year:04d}{month + 1:02d}"


def period_range(first: str, last: str) -> list[str]:
    """Return all periods from `first` to `last`, inclusive."""
    start, end = first_day(first), first_day(last)
    months = (end.year - start.year) * 12 + end.month - start.month
    return [shift_period(first, offset) for offset in range(months + 1)]


def try_parse_timestamp(name: str) -> Column:
    """Parse column `name` as a `yyyy/MM/dd[ HH:mm:ss]` timestamp, returning null if invalid."""
    timestamp = F.replace(name, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    return F.when(F.col(name).rlike(_TEXT_DATE_PATTERN), timestamp)


def parse_timestamp_strict(name: str) -> Column:
    """Parse `yyyy/MM/dd` or ISO timestamps. Nulls are preserved and invalid values fail the job."""
    text = F.col(name)
    iso = F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp_ntz")
    )
    parse_error = F.raise_error(F.concat(F.lit(f"{name} is not a date: "), text))
    return F.when(
        text.isNotNull(), F.coalesce(try_parse_timestamp(name), iso, parse_error)
    )


@cache
def day_of(name: str) -> Column:
    """Cast the timestamp in column `name` to a date."""
    return F.col(name).cast("date")


@cache
def period_of(name: str) -> Column:
    """Return the period of the timestamp or date in column `name`."""
    return F.date_format(name, "yyyyMM")


def is_period(name: str) -> Column:
    """Check whether the entire string in column `name` is a valid period."""
    return F.col(name).rlike(rf"\A{_PERIOD_PATTERN}\z")


def month_index(name: str) -> Column:
    """Return the month index of timestamp column `name`. Consecutive months differ by 1."""
    return F.year(name) * 12 + F.month(name)


def period_index(name: str) -> Column:
    """Return the `month_index` of a period column, or null if the period is malformed."""
    year = F.substring(name, 1, 4).cast("int")
    month = F.substring(name, 5, 2).cast("int")
    return F.when(is_period(name), year * 12 + month)


@cache
def on_or_after(name: str, day: date) -> Column:
    """Check whether the timestamp in column `name` is on or after `day`."""
    return F.col(name) >= _midnight(day)


@cache
def on_or_before(name: str, day: date) -> Column:
    """Check whether the timestamp in column `name` is no later than the end of `day`."""
    return F.col(name) < _midnight(day + timedelta(days=1))


def in_periods(name: str, first: str, last: str) -> Column:
    """Check whether the timestamp in column `name` is in periods `first` to `last`, inclusive."""
    return on_or_after(name, first_day(first)) & on_or_before(name, last_day(last))


def _midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")
