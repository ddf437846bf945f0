"""Forecasts of collections and of the loan status distribution."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import key_month_number, month_number, month_start
from lendmart.functions.money import coalesce_zero
from lendmart.functions.status import LOAN_STATUSES
from lendmart.model import StarSchema
from lendmart.plans.calendar import FIRST_DAY
from lendmart.reports.history import build_month_end_snapshots


def collections_trend(
    star: StarSchema, through: date, since: date = FIRST_DAY, months_ahead: int = 6
) -> DataFrame:
    """Fit a least-squares trend to each loan type's monthly collections and extrapolate it.

    With evenly spaced months the fit needs only two sums: the amounts, and the amounts weighted
    by their offset from the middle month. Months without payments contribute to neither, so they
    count as 0 without having to be filled in.
    """
    first_month = month_number(since)
    last_month = month_number(through)
    num_months = last_month - first_month + 1
    if num_months < 2:
        raise ValueError("A trend needs at least two months")

    # Double the offsets from the middle month so they stay integers and the sums stay exact.
    month = F.col("month")
    amount = coalesce_zero("payment_amount")
    doubled_offset = 2 * month - (first_month + last_month)
    loan_totals = (
        star.payments.withColumn("month", key_month_number("payment_date_key"))
        .filter(month.between(first_month, last_month))
        .groupBy("loan_id")
        .agg(
            F.sum(amount).alias("amount"),
            F.sum(amount * doubled_offset).alias("moment"),
        )
    )
    sum_squared_offsets = num_months * (num_months**2 - 1) / 12
    trends = (
        loan_totals.join(star.loans.select("loan_id", "loan_type"), "loan_id")
        .groupBy("loan_type")
        .agg(
            (F.sum("amount").cast("double") / num_months).alias("mean"),
            (F.sum("moment").cast("double") / (2 * sum_squared_offsets)).alias(
                "monthly_change"
            ),
        )
    )
    forecast_month = F.explode(
        F.sequence(F.lit(last_month + 1), F.lit(last_month + months_ahead))
    )
    return trends.withColumn("month", forecast_month).select(
        "loan_type",
        month_start("month").alias("month_start"),
        (F.col("mean") + F.col("monthly_change") * doubled_offset / 2).alias(
            "forecast_amount"
        ),
        "monthly_change",
    )


def project_statuses(
    star: StarSchema, as_of: date, months_ahead: int = 24
) -> DataFrame:
    """Project monthly loan counts by type and status, assuming historical roll rates hold.

    One pass over the history gives each loan type's initial distribution and monthly transition
    matrix. A status with no observed transitions is treated as absorbing. New originations are
    not modelled.
    """
    transitions = (
        build_month_end_snapshots(star, as_of)
        .groupBy("loan_type", F.col("previous.status").alias("origin"), "status")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("month") == month_number(as_of)).alias("at_start"),
        )
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("double")

    def transition_rate(origin: str, status: str) -> Column:
        is_from_origin = F.col("origin") == origin
        transition_count = sum_if("moves", is_from_origin & (F.col("status") == status))
        observed_rate = F.try_divide(transition_count, sum_if("moves", is_from_origin))
        return F.coalesce(observed_rate, F.lit(float(origin == status))).alias(
            f"{origin}_to_{status}"
        )

    markov_chains = transitions.groupBy("loan_type").agg(
        F.array(
            *(sum_if("at_start", F.col("status") == s) for s in LOAN_STATUSES)
        ).alias("mix"),
        *(
            transition_rate(origin, status)
            for origin in LOAN_STATUSES
            for status in LOAN_STATUSES
        ),
    )

    def append_next_month(acc: Column, _: Column) -> Column:
        counts = F.element_at(acc, -1)
        next_counts = (
            sum(
                counts[i] * F.col(f"{origin}_to_{status}")
                for i, origin in enumerate(LOAN_STATUSES)
            )
            for status in LOAN_STATUSES
        )
        return F.concat(acc, F.array(F.array(*next_counts)))

    projections = F.aggregate(
        F.array_repeat(F.lit(True), months_ahead), F.array("mix"), append_next_month
    )
    counts_by_status = F.map_from_arrays(F.lit(list(LOAN_STATUSES)), "projected")
    return (
        markov_chains.select(
            "loan_type", F.posexplode(projections).alias("months_ahead", "projected")
        )
        .filter(F.col("months_ahead") > 0)
        .select(
            "loan_type",
            "months_ahead",
            F.explode(counts_by_status).alias("status", "expected_loans"),
        )
    )
