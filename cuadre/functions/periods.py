"""Helpers for three representations of a calendar month.

A *period* is a YYYYMM integer that sorts chronologically. A *month index* counts months from year
0, so consecutive months differ by one. A *label* is the MMYYYY string stored in summary tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.money import truncated_blocks

FIRST_PERIOD = 100001
LAST_PERIOD = 999912
INVALID_PARTITION = "invalid"


def period_of(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a YYYYMM period."""
    return F.year(date_col) * 100 + F.month(date_col)


def is_valid_period(period: Column) -> Column:
    """Check whether a period has six digits and a month from 01 to 12."""
    return period.between(FIRST_PERIOD, LAST_PERIOD) & _has_valid_month(period)


def period_partition(period: Column) -> Column:
    """Return a period's partition value. Invalid periods share one to bound the partition count."""
    return F.when(is_valid_period(period), period.cast("string")).otherwise(
        INVALID_PARTITION
    )


def period_year(period: Column) -> Column:
    """Extract the year from a period."""
    return truncated_blocks(period, 100)


def period_start(period: Column) -> Column:
    """Return the first day of a valid period."""
    return F.make_date(period_year(period), period % 100, F.lit(1))


def period_to_month_index(period: Column) -> Column:
    """Convert a period to a month index, or null if its month is outside 01 to 12."""
    return F.when(_has_valid_month(period), period_year(period) * 12 + period % 100 - 1)


def month_index_to_period(index: Column) -> Column:
    """Convert a month index to a period."""
    return truncated_blocks(index, 12) * 100 + index % 12 + 1


def shift_period(period: Column, months: int) -> Column:
    """Shift a period forward by ``months``, or backward if negative."""
    return month_index_to_period(period_to_month_index(period) + months)


def format_period_label(period: Column) -> Column:
    """Format a period as a zero-padded MMYYYY label."""
    return F.format_string("%02d%04d", period % 100, period_year(period))


def parse_period_label(label: Column | str) -> Column:
    """Parse a label into a period. Use this as the sort key, as raw labels sort by month first."""
    return F.substr(label, F.lit(3)).cast("int") * 100 + F.substring(label, 1, 2).cast(
        "int"
    )


def validate_period(period: int) -> None:
    """Raise ``ValueError`` if a job argument is not a valid period."""
    in_range = isinstance(period, int) and FIRST_PERIOD <= period <= LAST_PERIOD
    if not (in_range and 1 <= period % 100 <= 12):
        raise ValueError(
            f"{period!r} is not a period: expected YYYYMM with month 01 to 12"
        )


def trailing_periods(end_period: int, months: int) -> list[int]:
    """Return ``months`` consecutive periods, up to and including ``end_period``."""
    validate_period(end_period)
    end = end_period // 100 * 12 + end_period % 100
    return [index // 12 * 100 + index % 12 + 1 for index in range(end - months, end)]


def _has_valid_month(period: Column) -> Column:
    return (period % 100).between(1, 12)
