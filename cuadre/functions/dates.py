"""Calendar arithmetic on dates and timezone-naive timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_date_range(date_col: str, start: date, end: date) -> Column:
    """Check whether ``date_col`` is between ``start`` (inclusive) and ``end`` (exclusive).

    The column is compared directly to allow predicate pushdown.
    """
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))


def in_year(date_col: str, year: int) -> Column:
    """Check whether ``date_col`` falls in the given calendar year."""
    return in_date_range(date_col, date(year, 1, 1), date(year + 1, 1, 1))


def days_late(due_date: Column | str, paid_date: Column | str) -> Column:
    """Return calendar days from due date to payment, ignoring time of day; negative if early."""
    return F.datediff(paid_date, due_date)


def is_month_end(date_col: Column) -> Column:
    """Check whether a date is the last day of its month."""
    return date_col == F.last_day(date_col)


def shift_due_date(due_date: Column, months: Column) -> Column:
    """Shift a due date by whole months, preserving month-ends and clamping out-of-range days."""
    shifted = F.add_months(due_date, months.cast("int"))
    return F.when(is_month_end(due_date), F.last_day(shifted)).otherwise(shifted)


def completed_years(start_date: Column | str, as_of: date) -> Column:
    """Return age or tenure in whole years; negative if ``start_date`` is after ``as_of``."""
    return F.floor(
        F.months_between(F.lit(as_of), start_date, roundOff=False) / 12
    ).cast("int")


def format_date(date_col: Column | str) -> Column:
    """Format a date or timestamp as DD/MM/YYYY."""
    return F.date_format(F.to_date(date_col), "dd/MM/yyyy")
