"""Level-payment amortization schedules and loan arrears.

Interest is rounded to the cent every month, so the balance has no closed form. It is computed in
integer cents with a per-row fold over the months, which requires no shuffle.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import key_to_date, whole_months_between
from lendmart.functions.money import floor_at_zero
from lendmart.model import MONEY, StarSchema

# Divisor that converts an annual rate in basis points to a monthly rate.
_MONTHLY_RATE_DENOMINATOR = 12 * 10_000

# Upper bound on the relative error of the annuity formula in double precision.
_DOUBLE_RELATIVE_ERROR = 1e-13


def arrears(star: StarSchema, as_of: date) -> DataFrame:
    """Return the instalment, scheduled balance and arrears at `as_of` per loan with valid terms."""
    term = F.col("loan_term_months")
    loans = star.loans.filter(
        (F.col("disbursed_amount") > 0)
        & F.col("disbursement_date_key").isNotNull()
        & (term >= 1)
        & F.col("interest_rate").between(0, 1)
    )
    months_elapsed = whole_months_between(
        key_to_date("disbursement_date_key"), F.lit(as_of)
    )
    arrears_amount = floor_at_zero(
        F.col("outstanding_principal") - F.col("scheduled_principal")
    )
    return (
        loans.withColumns(
            {
                "cents": (F.col("disbursed_amount") * 100).cast("long"),
                "basis_points": (F.col("interest_rate") * 10_000).cast("long"),
                "instalments_due": F.greatest(F.lit(0), F.least(months_elapsed, term)),
            }
        )
        .withColumn(
            "instalment_cents", _monthly_instalment(F.col("cents"), term.cast("long"))
        )
        .withColumn("scheduled_principal", _cents_to_money(_scheduled_balance()))
        .select(
            "loan_id",
            _cents_to_money(F.col("instalment_cents")).alias("instalment"),
            "instalments_due",
            "scheduled_principal",
            "outstanding_principal",
            arrears_amount.cast(MONEY).alias("arrears_amount"),
        )
    )


def _monthly_instalment(principal_cents: Column, term: Column) -> Column:
    """Compute the annuity payment as the first month's exact interest plus its principal part.

    Double precision is enough to round to the cent unless the amount is very large or falls on a
    half cent. Those cases fall back to decimal arithmetic.
    """
    rate = F.col("basis_points") / _MONTHLY_RATE_DENOMINATOR
    interest_cents, remainder = _monthly_interest(principal_cents)
    principal_part = principal_cents * rate / F.expm1(term * F.log1p(rate))
    lower_bound, upper_bound = (
        F.floor(
            remainder / _MONTHLY_RATE_DENOMINATOR + principal_part * (1 + error) + 0.5
        )
        for error in (-_DOUBLE_RELATIVE_ERROR, _DOUBLE_RELATIVE_ERROR)
    )
    return (
        F.when(rate == 0, _integer_divide(2 * principal_cents + term, 2 * term))
        .when(lower_bound == upper_bound, interest_cents + lower_bound)
        .otherwise(_decimal_annuity(principal_cents, term))
    )


def _decimal_annuity(principal_cents: Column, term: Column) -> Column:
    """Divide the principal by the sum of the monthly discount factors, kept to 25 decimal places.

    Spark reduces the scale of high-precision decimal products, so the sum is stored as an integer
    scaled by 10^25.
    """
    scaled_one = F.lit(Decimal(10**25))
    scaled_growth = (F.col("basis_points") + _MONTHLY_RATE_DENOMINATOR).cast(
        "decimal(6,0)"
    )

    def add_discount_factor(acc: Column, _: Column) -> Column:
        return ((acc + scaled_one) * _MONTHLY_RATE_DENOMINATOR / scaled_growth).cast(
            "decimal(31,0)"
        )

    months = F.array_repeat(F.lit(True), term.cast("int"))
    annuity_factor = F.aggregate(
        months, F.lit(0).cast("decimal(31,0)"), add_discount_factor
    )
    return F.round(
        principal_cents * F.lit(Decimal(10**19)) / (annuity_factor / 10**6)
    ).cast("long")


def _scheduled_balance() -> Column:
    def apply_instalment(balance: Column, _: Column) -> Column:
        whole_cents, remainder = _monthly_interest(balance)
        interest = whole_cents + (2 * remainder >= _MONTHLY_RATE_DENOMINATOR).cast(
            "long"
        )
        return F.greatest(balance + interest - F.col("instalment_cents"), F.lit(0))

    instalments_due = F.col("instalments_due")
    remaining_balance = F.aggregate(
        F.array_repeat(F.lit(True), instalments_due), "cents", apply_instalment
    )
    return F.when(
        instalments_due < F.col("loan_term_months"), remaining_balance
    ).otherwise(0)


def _monthly_interest(balance_cents: Column) -> tuple[Column, Column]:
    """Return one month's interest as whole cents and a remainder, avoiding overflow.

    The remainder is in units of 1/`_MONTHLY_RATE_DENOMINATOR` of a cent.
    """
    basis_points = F.col("basis_points")
    divisor = F.lit(_MONTHLY_RATE_DENOMINATOR)
    partial_product = balance_cents % divisor * basis_points
    whole_cents = _integer_divide(
        balance_cents, divisor
    ) * basis_points + _integer_divide(partial_product, divisor)
    return whole_cents, partial_product % divisor


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)
