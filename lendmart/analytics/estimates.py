"""Approximate payment statistics that use sketches to avoid sorting or shuffling every payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import key_month_number, key_year, month_start
from lendmart.model import MONEY, StarSchema
from lendmart.operators.joins import lookup_join
from lendmart.operators.sketches import distinct_estimate, distinct_sketch, merge_bucket
from lendmart.plans.calendar import Calendar
from lendmart.plans.records import filter_loadable_repayments

_PERCENTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# A KLL sketch of this size has a rank error below 1 in 2,000.
_SKETCH_SIZE = 8192


def estimate_active_payers(
    repayments: DataFrame, calendar: Calendar, trailing_months: int = 12
) -> DataFrame:
    """Estimate distinct payers per month and over the `trailing_months` ending in that month.

    Duplicate records do not affect a sketch, so the raw feed is read without deduplication. The
    monthly sketches are merged to get the trailing counts.
    """
    monthly_sketches = (
        filter_loadable_repayments(
            repayments.filter(F.col("payment_amount") > 0), calendar
        )
        .select(
            "customer_id",
            key_month_number("payment_date_key").alias("paid_month"),
            merge_bucket(),
        )
        .groupBy("paid_month", "lane")
        .agg(distinct_sketch(F.col("customer_id")).alias("payers"))
    )
    paid_month = F.col("paid_month")
    window_end_month = F.explode(
        F.sequence(paid_month, paid_month + trailing_months - 1)
    )
    current_month_sketch = F.when(F.col("month") == paid_month, F.col("payers"))
    return (
        monthly_sketches.withColumn("month", window_end_month)
        .groupBy(month_start("month").alias("month_start"))
        .agg(
            distinct_estimate(current_month_sketch).alias("month_payers"),
            distinct_estimate("payers").alias("trailing_payers"),
        )
        .filter(F.col("month_payers") > 0)
        .withColumn("trailing_payers", F.greatest("month_payers", "trailing_payers"))
    )


def payment_percentiles(star: StarSchema) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive payments by loan type and year."""
    amount = F.col("payment_amount")
    payments = star.payments.filter(amount > 0).select(
        "loan_id", key_year("payment_date_key").alias("payment_year"), amount
    )
    # Integer cents fit in a long, so every estimate exactly matches an observed amount.
    sketch = F.kll_sketch_agg_bigint((amount * 100).cast("long"), _SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(_PERCENTILES.values()))
    )
    loan_types = star.loans.select("loan_id", "loan_type")
    aggregated = (
        lookup_join(payments, loan_types, ["loan_id"], costly_rows=True)
        .groupBy("loan_type", "payment_year")
        .agg(F.count("*").alias("payment_count"), quantiles.alias("cents"))
    )
    percentile_columns = [
        (F.col("cents")[index].cast("decimal(18)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(_PERCENTILES)
    ]
    return aggregated.select(
        "loan_type", "payment_year", "payment_count", *percentile_columns
    )
