"""Helpers for dates, date keys (YYYYMMDD) and month numbers (year * 12 + month - 1)."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on any calendar's span in months. Much longer terms overflow Spark's date type.
_MAX_TERM_MONTHS = 12 * date.max.year


def date_key(date_col: Column | str) -> Column:
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def key_year(key_col: str) -> Column:
    return (F.col(key_col) / 10000).cast("int")


def key_year_month(key_col: str) -> Column:
    """Extract YYYYMM from a date key."""
    return (F.col(key_col) / 100).cast("int")


def _key_month_of_year(key_col: str) -> Column:
    return key_year_month(key_col) % 100


def key_to_date(key_col: str) -> Column:
    return F.make_date(
        key_year(key_col), _key_month_of_year(key_col), F.col(key_col) % 100
    )


def key_month_number(key_col: str) -> Column:
    """Convert a date key to a month number."""
    return key_year(key_col) * 12 + _key_month_of_year(key_col) - 1


def month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def month_start(month_col: str) -> Column:
    """Convert a month number to the first day of that month."""
    return F.make_date(
        (F.col(month_col) / 12).cast("int"), F.col(month_col) % 12 + 1, F.lit(1)
    )


def month_end(month_col: str) -> Column:
    """Convert a month number to the last day of that month."""
    return F.last_day(month_start(month_col))


def safe_add_months(start: Column, months: Column) -> Column:
    """Add `months` to `start`, clamping to month end. Return null if `months` is out of range."""
    return F.when(
        months.between(-_MAX_TERM_MONTHS, _MAX_TERM_MONTHS), F.add_months(start, months)
    )


def whole_months_between(start: Column, end: Column) -> Column:
    """Return the largest n such that `start` plus n months is on or before `end`."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.when(F.add_months(start, months) > end, months - 1).otherwise(months)
