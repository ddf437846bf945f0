"""Aggregate loan measures shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.money import coalesce_zero, total


def is_funded() -> Column:
    return F.col("disbursed_amount").isNotNull()


def is_open() -> Column:
    """Return whether the loan has outstanding principal."""
    return F.col("outstanding_principal") > 0


def filter_loans_in_scope(loans: DataFrame, funded_only: bool) -> DataFrame:
    """Return funded loans if `funded_only`; otherwise include pending and rejected applications."""
    return loans.filter(is_funded()) if funded_only else loans


def _default_count() -> Column:
    return coalesce_zero(F.sum("default_flag"))


_MEASURES = {
    "loan_count": lambda: F.count("*"),
    "funded_count": lambda: F.count("disbursed_amount"),
    "approved_amount": lambda: total("approved_amount"),
    "disbursed_amount": lambda: total("disbursed_amount"),
    "total_paid_amount": lambda: total("total_paid_amount"),
    "outstanding_principal": lambda: total("outstanding_principal"),
    "defaulted_principal": lambda: total(
        F.when(F.col("default_flag") == 1, F.col("outstanding_principal"))
    ),
    "default_count": _default_count,
    "default_rate": lambda: F.try_divide(_default_count(), F.count("*")),
    "funded_default_rate": lambda: F.try_divide(
        _default_count(), F.count("disbursed_amount")
    ),
}


def get_measures(*names: str) -> list[Column]:
    """Return the aggregate expression for each measure, aliased to the measure's name."""
    return [_MEASURES[name]().alias(name) for name in names]
