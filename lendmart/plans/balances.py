"""Loan balances and statuses, computed from the full payment history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.status import BALANCE_COLUMNS, PaymentTotals, is_late, is_missed
from lendmart.operators.merge import PREVIOUS, update_from


def rollup_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per loan ID, whether or not the loan exists. An all-null sum is null."""
    return payments.groupBy("loan_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("payment_amount").alias("total_paid_amount"),
        F.sum("principal_component").alias("total_principal"),
        F.sum("interest_component").alias("total_interest"),
        F.sum("late_fee").alias("total_late_fee"),
        F.count_if(is_late()).alias("late_count"),
        F.count_if(is_missed()).alias("missed_count"),
    )


def aggregate_payment_totals(payments: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the `PaymentTotals` of payments grouped by `keys`."""
    return payments.groupBy(*keys).agg(*PaymentTotals.aggregates())


def refresh_balances(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Recompute each loan's total paid, outstanding principal, status and default flag.

    Payments are aggregated per loan first, so the join is one-to-one even if they are skewed.
    """
    return update_from(
        loans,
        aggregate_payment_totals(payments, "loan_id"),
        ["loan_id"],
        current_balance_columns(),
    )


def find_changed_balances(loans: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute balances from `totals` and return changed loans, with old values in `PREVIOUS`."""
    balances = F.struct(*BALANCE_COLUMNS)
    updated = update_from(
        loans, totals, ["loan_id"], {**current_balance_columns(), PREVIOUS: balances}
    )
    return updated.filter(F.col(PREVIOUS) != balances)


def flatten_balance_changes(
    changes: DataFrame, before_prefix: str, after_prefix: str
) -> DataFrame:
    """Flatten `find_changed_balances` output into a loan ID and prefixed before/after columns."""
    return changes.select(
        "loan_id",
        *(
            F.col(PREVIOUS)[name].alias(before_prefix + name)
            for name in BALANCE_COLUMNS
        ),
        *(F.col(name).alias(after_prefix + name) for name in BALANCE_COLUMNS),
    )


def current_balance_columns() -> dict[str, Column]:
    """Return the balance and status expressions for loans joined to their `PaymentTotals`.

    A loan without a disbursed amount keeps its status and outstanding principal.
    """
    disbursed = F.col("disbursed_amount")
    balances = PaymentTotals.from_columns().balances(disbursed)
    for name in ("status", "outstanding_principal"):
        balances[name] = F.when(disbursed.isNull(), F.col(name)).otherwise(
            balances[name]
        )
    return balances
