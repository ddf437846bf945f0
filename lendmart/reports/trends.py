"""Time series reports on lending and repayments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import key_month_number, month_start
from lendmart.functions.money import total
from lendmart.model import (
    DISBURSEMENTS,
    FACT_LOAN,
    FACT_REPAYMENT,
    MONEY_TOTAL,
    ORIGINATIONS,
    Feeds,
    StarSchema,
)
from lendmart.operators.dedup import drop_null_keys
from lendmart.operators.rows import union_all
from lendmart.plans.calendar import join_calendar
from lendmart.plans.records import get_latest_records
from lendmart.reports.measures import filter_loans_in_scope, is_funded, get_measures

# For each fact table, the roles of the date dimension and the amount column for each role.
_DATE_ROLES = {
    FACT_LOAN: {
        "origination": "approved_amount",
        "disbursement": "disbursed_amount",
        "maturity": "disbursed_amount",
    },
    FACT_REPAYMENT: {"payment": "payment_amount"},
}
_PERIOD_LEVELS = {
    "calendar_year": "year",
    "calendar_quarter": "quarter",
    "calendar_month": "month",
    "day_of_month": "day",
}


def default_trend(star: StarSchema) -> DataFrame:
    """Return the current default rate by origination month."""
    measure_names = (
        "loan_count",
        "funded_count",
        "default_count",
        "default_rate",
        "funded_default_rate",
    )
    return _aggregate_by_month(
        star.loans, "origination_date_key", *get_measures(*measure_names)
    )


def monthly_originations(star: StarSchema, funded_only: bool = False) -> DataFrame:
    """Return the loan count and approved amount by origination month."""
    loans = filter_loans_in_scope(star.loans, funded_only)
    return _aggregate_by_month(
        loans, "origination_date_key", *get_measures("loan_count", "approved_amount")
    )


def monthly_repayments(star: StarSchema) -> DataFrame:
    """Return repayments by payment month, split into principal, interest and late fees."""
    return _aggregate_by_month(
        star.payments,
        "payment_date_key",
        F.count("*").alias("payment_count"),
        total("payment_amount").alias("repaid_amount"),
        total("principal_component").alias("principal_amount"),
        total("interest_component").alias("interest_amount"),
        total("late_fee").alias("late_fee_amount"),
    )


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Return counts and amounts by day, month, quarter, year and in total, for each date role.

    Facts are pre-aggregated by day, so the five grouping sets expand daily rows, not fact rows.
    """

    def build_role_struct(role: str, amount_column: str) -> Column:
        return F.struct(
            F.lit(role).alias("date_role"),
            F.col(f"{role}_date_key").alias("date_key"),
            F.col(amount_column).alias("amount"),
        )

    facts = union_all(
        star[fact].select(
            F.inline(F.array(*(build_role_struct(*item) for item in roles.items())))
        )
        for fact, roles in _DATE_ROLES.items()
    )
    daily_totals = facts.groupBy("date_role", "date_key").agg(
        F.count("*").alias("facts"), F.sum("amount").alias("amount")
    )
    date_parts = list(_PERIOD_LEVELS)
    grouping_sets = [
        ["date_role", *date_parts[:depth]] for depth in range(len(date_parts) + 1)
    ]
    level_labels = [
        F.when(F.col(part).isNotNull(), _PERIOD_LEVELS[part])
        for part in reversed(date_parts)
    ]
    return (
        join_calendar(daily_totals, star.dates, "date_key", *date_parts)
        .groupingSets(grouping_sets, "date_role", *date_parts)
        .agg(F.sum("facts").alias("fact_count"), total("amount").alias("amount"))
        .select(
            "date_role",
            F.coalesce(*level_labels, F.lit("total")).alias("period_level"),
            *(F.col(part).cast("int") for part in date_parts),
            "fact_count",
            "amount",
        )
    )


def cash_flow(star: StarSchema) -> DataFrame:
    """Return disbursements and repayments for every month from the first to the last active one."""
    disbursements = drop_null_keys(star.loans, ["disbursement_date_key"]).select(
        key_month_number("disbursement_date_key").alias("active_month"),
        "disbursed_amount",
    )
    repayments = star.payments.select(
        key_month_number("payment_date_key").alias("active_month"), "payment_amount"
    )
    monthly_totals = (
        union_all([disbursements, repayments])
        .groupBy("active_month")
        .agg(
            total("disbursed_amount").alias("lent"),
            total("payment_amount").alias("collected"),
        )
    )

    # From here on there is one row per calendar month. Explode each to fill the gap after it.
    month = F.col("month")
    active_month = F.col("active_month")
    last_filled = F.coalesce(
        F.lead(active_month).over(Window.orderBy(active_month)) - 1, active_month
    )
    all_months = monthly_totals.withColumn("last_filled", last_filled).withColumn(
        "month", F.explode(F.sequence(active_month, "last_filled"))
    )
    outflow, inflow = (
        F.when(month == active_month, F.col(c)).otherwise(0)
        for c in ("lent", "collected")
    )
    month_window = Window.orderBy(month)
    ytd_window = Window.partitionBy(F.floor(month / 12)).orderBy(month)
    amounts = {
        "disbursed_amount": outflow,
        "repaid_amount": inflow,
        "net_amount": inflow - outflow,
        "cumulative_net": F.sum(inflow - outflow).over(month_window),
        "repaid_year_to_date": F.sum(inflow).over(ytd_window),
        "repaid_year_before": F.lag(inflow, 12).over(month_window),
    }
    return all_months.select(
        month_start("month").alias("month_start"),
        *(amount.cast(MONEY_TOTAL).alias(name) for name, amount in amounts.items()),
    )


def application_funnel(feeds: Feeds) -> DataFrame:
    """Return applications, approvals and fundings by month and channel, with median wait times.

    Reads the feeds because the star schema stores neither the application date nor the decision.
    The medians are exact and keep one counter in memory per distinct number of days.
    """
    applications = get_latest_records(feeds.originations, ORIGINATIONS)
    disbursements = get_latest_records(feeds.disbursements, DISBURSEMENTS).select(
        "loan_id", "disbursement_date", "disbursed_amount"
    )
    is_approved = F.col("status") == "Approved"

    def median_days_to(end_date_column: str, condition: Column) -> Column:
        days = F.datediff(end_date_column, "application_date")
        return F.median(F.when(condition & (days >= 0), days))

    return (
        drop_null_keys(applications, ["application_date"])
        .join(disbursements, "loan_id", "left")
        .groupBy(F.trunc("application_date", "month").alias("month_start"), "channel")
        .agg(
            F.count("*").alias("application_count"),
            F.count_if(is_approved).alias("approved_count"),
            F.count_if(F.col("status") == "Rejected").alias("rejected_count"),
            F.count_if(is_funded()).alias("funded_count"),
            median_days_to("approval_date", is_approved).alias(
                "median_days_to_approval"
            ),
            median_days_to("disbursement_date", is_funded()).alias(
                "median_days_to_funding"
            ),
        )
    )


def _aggregate_by_month(
    facts: DataFrame, date_key_column: str, *aggregates: Column
) -> DataFrame:
    monthly_totals = facts.groupBy(
        key_month_number(date_key_column).alias("month")
    ).agg(*aggregates)
    return monthly_totals.select(month_start("month").alias("month_start"), "*").drop(
        "month"
    )
