"""Derive a loan's balance, status and default flag from its payment totals."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.money import floor_at_zero, coalesce_zero
from lendmart.model import MONEY

# Adverse payment statuses and their delinquency thresholds (number of payments).
LATE, LATE_LIMIT = "Late", 2
MISSED, MISSED_LIMIT = "Missed", 1

# Statuses of a funded loan.
ACTIVE = "Active"
DELINQUENT = "Delinquent"
CLOSED = "Closed"
LOAN_STATUSES = (ACTIVE, DELINQUENT, CLOSED)

# Loan columns derived from the payment totals.
BALANCE_COLUMNS = (
    "total_paid_amount",
    "outstanding_principal",
    "status",
    "default_flag",
)


def is_late() -> Column:
    return F.col("payment_status") == LATE


def is_missed() -> Column:
    return F.col("payment_status") == MISSED


def has_delinquent_history(late_count: Column, missed_count: Column) -> Column:
    """Return whether the late or missed count meets the delinquency threshold for an open loan."""
    return (missed_count >= MISSED_LIMIT) | (late_count >= LATE_LIMIT)


@dataclass(frozen=True)
class PaymentTotals:
    """Additive aggregates over a set of payments. Nulls are treated as 0."""

    paid: Column
    principal: Column
    late_count: Column
    missed_count: Column

    NAMES = ("paid", "principal", "late_count", "missed_count")

    @staticmethod
    def contributions() -> dict[str, Column]:
        """Return the per-row expression that is summed for each total."""
        return {
            "paid": coalesce_zero("payment_amount"),
            "principal": coalesce_zero("principal_component"),
            "late_count": F.when(is_late(), 1).otherwise(0),
            "missed_count": F.when(is_missed(), 1).otherwise(0),
        }

    @classmethod
    def aggregates(cls) -> list[Column]:
        return [F.sum(expr).alias(name) for name, expr in cls.contributions().items()]

    @classmethod
    def from_columns(cls, prefix: str = "") -> "PaymentTotals":
        return cls(*(coalesce_zero(prefix + name) for name in cls.NAMES))

    def __sub__(self, other: "PaymentTotals") -> "PaymentTotals":
        return PaymentTotals(
            *(getattr(self, name) - getattr(other, name) for name in self.NAMES)
        )

    def balances(self, disbursed: Column) -> dict[str, Column]:
        """Return the `BALANCE_COLUMNS` expressions for a funded loan with these totals."""
        is_paid_off = (self.principal >= disbursed) & (self.principal > 0)
        is_delinquent = (disbursed > self.principal) & has_delinquent_history(
            self.late_count, self.missed_count
        )
        return {
            "total_paid_amount": self.paid.cast(MONEY),
            "outstanding_principal": floor_at_zero(disbursed - self.principal).cast(
                MONEY
            ),
            "status": F.when(is_paid_off, CLOSED)
            .when(is_delinquent, DELINQUENT)
            .otherwise(ACTIVE),
            "default_flag": F.when(is_delinquent, 1).otherwise(0),
        }
