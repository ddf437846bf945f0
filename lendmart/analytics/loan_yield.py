"""Internal rate of return (IRR) of closed loans."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import key_to_date
from lendmart.functions.status import CLOSED, PaymentTotals
from lendmart.model import StarSchema
from lendmart.plans.balances import current_balance_columns, aggregate_payment_totals

# Annual growth factors outside this range indicate bad data and are reported as null.
MIN_FACTOR, MAX_FACTOR = 0.1, 10.0

_DAYS_PER_YEAR = 365
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-12


def realized_yield(star: StarSchema) -> DataFrame:
    """Compute the annual yield factor (1 + IRR) of each closed loan.

    This is the factor at which the present value of the payments equals the disbursed amount.
    Payments are summed per day, so a loan has at most one cash flow per calendar day. The factor
    is unique when all cash flows are positive and dated after disbursement, and null otherwise.
    """
    cash_flow = F.struct(
        F.unix_date(key_to_date("payment_date_key")).alias("day"),
        F.col("paid").cast("double").alias("amount"),
    )
    loan_cash_flows = (
        aggregate_payment_totals(star.payments, "loan_id", "payment_date_key")
        .repartition("loan_id")
        .groupBy("loan_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("paid") != 0, cash_flow))).alias(
                "flows"
            ),
            *(F.sum(name).alias(name) for name in PaymentTotals.NAMES),
        )
    )
    closed_loans = (
        star.loans.filter(
            (F.col("disbursed_amount") > 0) & F.isnotnull("disbursement_date_key")
        )
        .join(loan_cash_flows, "loan_id")
        .filter(current_balance_columns()["status"] == CLOSED)
        .select(
            "loan_id",
            "flows",
            F.unix_date(key_to_date("disbursement_date_key")).alias("start"),
            F.col("disbursed_amount").cast("double").alias("lent"),
        )
    )

    flow_count = F.size("flows")
    has_conventional_flows = F.forall(
        "flows", lambda f: (f["amount"] > 0) & (f["day"] > F.col("start"))
    )
    return closed_loans.select(
        "loan_id",
        flow_count.cast("long").alias("flow_count"),
        F.when((flow_count > 0) & has_conventional_flows, _solve_factor()).alias(
            "yield_factor"
        ),
    )


def _solve_factor() -> Column:
    """Solve ln(present value / disbursed amount) = 0 for x = ln(factor) with Newton's method.

    The function is convex and decreasing, so the iteration converges from any initial guess.
    """
    log_min = math.log(MIN_FACTOR)
    log_max = math.log(MAX_FACTOR)

    def make_state(x: Column, previous_x: Column) -> Column:
        return F.struct(x.alias("x"), previous_x.alias("before"))

    def iterate(state: Column, _: Column) -> Column:
        x = state["x"]
        next_x = F.greatest(
            F.lit(log_min - 1), F.least(F.lit(log_max + 1), x + _newton_step(x))
        )
        not_converged = F.abs(x - state["before"]) > _TOLERANCE
        return F.when(not_converged, make_state(next_x, x)).otherwise(state)

    def extract_factor(state: Column) -> Column:
        in_range = state["x"].between(log_min - _TOLERANCE, log_max + _TOLERANCE)
        return F.when(in_range, F.exp(state["x"]))

    iterations = F.array_repeat(F.lit(True), _MAX_ITERATIONS)
    return F.aggregate(
        iterations, make_state(F.lit(0.0), F.lit(math.inf)), iterate, extract_factor
    )


def _newton_step(x: Column) -> Column:
    """Return ln(present value / disbursed amount) divided by the cash flows' Macaulay duration."""

    def make_accumulator(present_value: Column, time_weighted_value: Column) -> Column:
        return F.struct(
            present_value.alias("value"), time_weighted_value.alias("weighted")
        )

    def add_cash_flow(acc: Column, flow: Column) -> Column:
        years = (flow["day"] - F.col("start")) / _DAYS_PER_YEAR
        present_value = flow["amount"] * F.exp(-x * years)
        return make_accumulator(
            acc["value"] + present_value, acc["weighted"] + present_value * years
        )

    def compute_step(acc: Column) -> Column:
        return F.log(acc["value"] / F.col("lent")) * acc["value"] / acc["weighted"]

    return F.aggregate(
        "flows", make_accumulator(F.lit(0.0), F.lit(0.0)), add_cash_flow, compute_step
    )
