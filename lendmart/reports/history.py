"""Historical balances and statuses, rebuilt from payments because the fact table overwrites them.

Payments are aggregated by loan and day or month before any window function is applied. A loan's
window partition therefore has at most one row per calendar day, regardless of its payment count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.functions.dates import (
    key_to_date,
    key_month_number,
    month_end,
    month_number,
    month_start,
)
from lendmart.functions.money import coalesce_zero, total
from lendmart.functions.status import BALANCE_COLUMNS, CLOSED, DELINQUENT, PaymentTotals
from lendmart.model import MONEY, MONEY_TOTAL, StarSchema
from lendmart.operators.dedup import drop_null_keys
from lendmart.operators.joins import lookup_join
from lendmart.plans.balances import aggregate_payment_totals
from lendmart.reports.measures import is_funded, get_measures

_RUNNING_PREFIX = "running_"


def balance_history(star: StarSchema) -> DataFrame:
    """Return each funded loan's balances and status at the end of every day with a payment."""
    daily_totals = aggregate_payment_totals(
        star.payments, "loan_id", "payment_date_key"
    )
    running_totals = daily_totals.select(
        "*", *_running_totals(_loan_window("payment_date_key"))
    )
    funded_loans = star.loans.filter(is_funded()).select("loan_id", "disbursed_amount")
    return running_totals.join(funded_loans, "loan_id").select(
        "loan_id",
        key_to_date("payment_date_key").alias("payment_date"),
        F.col("paid").cast(MONEY).alias("paid_amount"),
        *_balance_columns(PaymentTotals.from_columns(_RUNNING_PREFIX)),
    )


def late_streaks(star: StarSchema, min_days: int = 2) -> DataFrame:
    """Return streaks of consecutive payment days on which a loan had a late or missed payment."""
    window = _loan_window("payment_date_key")
    is_late_or_missed = F.col("late_count") + F.col("missed_count") > 0
    daily_totals = aggregate_payment_totals(
        star.payments, "loan_id", "payment_date_key"
    ).withColumns(
        {
            "good_days_before": F.count_if(~is_late_or_missed).over(
                _cumulative_window(window)
            ),
            "is_last": F.lead("payment_date_key").over(window).isNull(),
        }
    )
    return (
        daily_totals.filter(is_late_or_missed)
        .groupBy("loan_id", "good_days_before")
        .agg(
            F.min(key_to_date("payment_date_key")).alias("first_date"),
            F.max(key_to_date("payment_date_key")).alias("last_date"),
            F.count("*").alias("bad_days"),
            F.sum("missed_count").alias("missed_count"),
            F.max("is_last").alias("ongoing"),
        )
        .filter(F.col("bad_days") >= min_days)
        .drop("good_days_before")
    )


def build_month_end_snapshots(star: StarSchema, through: date) -> DataFrame:
    """Return one row per funded loan and `month`, from `first_month` to the month of `through`.

    Each row has the month-end balances and a `previous` struct with the prior month's balances
    (null in the first month). Running totals are computed only for months with payments and then
    forward-filled, so the full loan-by-month grid is never shuffled.
    """
    last_month = month_number(through)
    month = F.col("month")
    paid_month = F.col("paid_month")
    first_month = F.col("first_month")
    payments = star.payments.withColumn(
        "paid_month", key_month_number("payment_date_key")
    )
    window = _loan_window("paid_month")
    monthly_totals = aggregate_payment_totals(
        payments.filter(paid_month <= last_month), "loan_id", "paid_month"
    ).select(
        "*",
        *_running_totals(window),
        F.lag(paid_month).over(window).alias("paid_month_before"),
        F.lead(paid_month).over(window).alias("paid_month_after"),
    )
    loans = drop_null_keys(
        star.loans, ["disbursed_amount", "disbursement_date_key"]
    ).select(
        "loan_id",
        "customer_id",
        "loan_type",
        "origination_date_key",
        "disbursed_amount",
        key_month_number("disbursement_date_key").alias("first_month"),
    )

    # A loan's first row also covers the months before its first payment, if it has one.
    interval_start = F.greatest(
        first_month, F.when(F.isnotnull("paid_month_before"), paid_month)
    )
    interval_end = F.coalesce(F.col("paid_month_after") - 1, F.lit(last_month))
    running_totals = PaymentTotals.from_columns(_RUNNING_PREFIX)
    intervals = (
        loans.join(monthly_totals, "loan_id", "left")
        .filter(interval_start <= interval_end)
        .withColumn("after", F.struct(*_balance_columns(running_totals)))
        .withColumn(
            "before",
            F.struct(*_balance_columns(running_totals - PaymentTotals.from_columns())),
        )
    )

    def balances_as_of(as_of_month: Column) -> Column:
        return F.when(as_of_month >= paid_month, F.col("after")).otherwise(
            F.col("before")
        )

    return intervals.withColumn(
        "month", F.explode(F.sequence(interval_start, interval_end))
    ).select(
        *loans.columns,
        month,
        *(balances_as_of(month)[name].alias(name) for name in BALANCE_COLUMNS),
        F.when(month > first_month, balances_as_of(month - 1)).alias("previous"),
    )


def month_end_snapshot(star: StarSchema, through: date) -> DataFrame:
    """Return each funded loan's balances and status at every month end since disbursement."""
    return build_month_end_snapshots(star, through).select(
        "loan_id",
        month_end("month").alias("month_end"),
        "customer_id",
        "loan_type",
        _months_on_book().alias("months_on_book"),
        *BALANCE_COLUMNS,
    )


def default_rate_over_time(star: StarSchema, through: date) -> DataFrame:
    """Return the open portfolio's size and its total and new defaults at each month end."""
    is_delinquent = F.col("status") == DELINQUENT
    was_delinquent = F.col("previous.status").eqNullSafe(DELINQUENT)
    monthly_totals = (
        build_month_end_snapshots(star, through)
        .groupBy("month")
        .agg(
            F.count_if(F.col("status") != CLOSED).alias("open_count"),
            *get_measures("default_count"),
            F.count_if(is_delinquent & ~was_delinquent).alias("new_default_count"),
            *get_measures("outstanding_principal", "defaulted_principal"),
        )
    )
    default_rate = F.try_divide("default_count", "open_count").alias("default_rate")
    return monthly_totals.select(
        month_end("month").alias("month_end"), "*", default_rate
    ).drop("month")


def roll_rates(star: StarSchema, through: date) -> DataFrame:
    """Return month-over-month status transition rates by loan type."""
    transitions = (
        build_month_end_snapshots(star, through)
        .filter(_months_on_book() > 0)
        .groupBy(
            "loan_type",
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("move_count"),
            total("previous.outstanding_principal").alias("moved_principal"),
        )
    )
    from_status_count = F.sum("move_count").over(
        Window.partitionBy("loan_type", "from_status")
    )
    return transitions.withColumn("roll_rate", F.col("move_count") / from_status_count)


def vintage_curves(star: StarSchema, through: date) -> DataFrame:
    """Return the cumulative default rate by disbursement quarter and months on book."""
    first_default = F.min(F.when(F.col("status") == DELINQUENT, _months_on_book()))
    cohort_counts = (
        build_month_end_snapshots(star, through)
        .groupBy("loan_id", "first_month")
        .agg(first_default.alias("first_default"))
        .groupBy("first_month", "first_default")
        .agg(F.count("*").alias("loans"))
    )
    loan_ages = F.sequence(F.lit(0), month_number(through) - F.col("first_month"))
    had_defaulted = F.col("first_default") <= F.col("months_on_book")
    return (
        cohort_counts.withColumn("months_on_book", F.explode(loan_ages))
        .withColumn("cohort_start", F.trunc(month_start("first_month"), "quarter"))
        .groupBy("cohort_start", "months_on_book")
        .agg(
            F.sum("loans").alias("loan_count"),
            coalesce_zero(F.sum(F.when(had_defaulted, F.col("loans")))).alias(
                "ever_default_count"
            ),
        )
        .withColumn(
            "ever_default_rate", F.col("ever_default_count") / F.col("loan_count")
        )
    )


def lending_to_delinquents(star: StarSchema, through: date) -> DataFrame:
    """Return funded loans whose borrower was delinquent on another loan at the prior month end.

    Arrears are aggregated by borrower and month, and the new loan's own contribution is then
    subtracted. This avoids a self-join across each borrower's loans.
    """
    checked_month = key_month_number("origination_date_key") - 1
    delinquent_snapshots = build_month_end_snapshots(star, through).filter(
        F.col("status") == DELINQUENT
    )
    # A loan can be delinquent before its own origination only if it was disbursed before then.
    own_loan_id = F.when(F.col("month") == checked_month, F.col("loan_id")).alias(
        "loan_id"
    )
    partial_arrears = materialize(
        delinquent_snapshots.groupBy("customer_id", "month", own_loan_id).agg(
            F.count("*").alias("loans"),
            F.sum("outstanding_principal").alias("principal"),
        ),
        "arrears",
    )
    customer_arrears = partial_arrears.groupBy("customer_id", "month").agg(
        F.sum("loans").alias("all_loans"), total("principal").alias("all_principal")
    )
    own_arrears = drop_null_keys(partial_arrears, ["loan_id"]).select(
        "loan_id", "loans", "principal"
    )
    new_loans = drop_null_keys(star.loans, ["customer_id", "disbursed_amount"]).select(
        "loan_id", "customer_id", "disbursed_amount", checked_month.alias("month")
    )
    other_principal = F.col("all_principal") - coalesce_zero("principal")
    return (
        lookup_join(new_loans, customer_arrears, ["customer_id", "month"])
        .join(own_arrears, "loan_id", "left")
        .select(
            "loan_id",
            "customer_id",
            month_end("month").alias("checked_on"),
            "disbursed_amount",
            (F.col("all_loans") - coalesce_zero("loans")).alias("delinquent_loans"),
            other_principal.cast(MONEY_TOTAL).alias("delinquent_principal"),
        )
        .filter(F.col("delinquent_loans") > 0)
    )


def _loan_window(order_column: str) -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy(order_column)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _running_totals(window: WindowSpec) -> list[Column]:
    cumulative_window = _cumulative_window(window)
    return [
        F.sum(name).over(cumulative_window).alias(_RUNNING_PREFIX + name)
        for name in PaymentTotals.NAMES
    ]


def _balance_columns(totals: PaymentTotals) -> list[Column]:
    return [
        value.alias(name)
        for name, value in totals.balances(F.col("disbursed_amount")).items()
    ]


def _months_on_book() -> Column:
    return F.col("month") - F.col("first_month")
