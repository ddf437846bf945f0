"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.model import MONEY_TOTAL


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def floor_at_zero(amount: Column) -> Column:
    """Replace negative amounts with 0. Unlike `greatest`, this preserves nulls."""
    return F.when(amount < 0, F.lit(0)).otherwise(amount)


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts as doubles, returning null if `denominator` is 0.

    Amounts are converted to whole cents, which doubles represent exactly, so equal proportions
    produce identical ratios.
    """
    return F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )
