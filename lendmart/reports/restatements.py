"""Restatements of closed months' totals caused by late-arriving and corrected records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import date_key, key_month_number, month_start
from lendmart.functions.money import total
from lendmart.model import (
    DISBURSEMENTS,
    FACT_REPAYMENT,
    MONEY_TOTAL,
    ORIGINATIONS,
    REPAYMENTS,
    Feeds,
    FeedSpec,
)
from lendmart.operators.dedup import drop_null_keys
from lendmart.operators.rows import union_all
from lendmart.plans.calendar import Calendar
from lendmart.plans.records import get_required_key_columns, origination_date


def month_close_restatements(feeds: Feeds, calendar: Calendar) -> DataFrame:
    """Compare the totals known at month close with the current totals, by measure and month.

    Each feed is read once, rather than replaying the load for every month.
    """
    facts = _loan_states(feeds, calendar).unionByName(_payments(feeds, calendar))
    facts = facts.filter(F.isnotnull("month") & (F.col("reported") | F.col("current")))

    def build_aggregates(flag_column: str) -> list[Column]:
        amount = total(F.when(F.col(flag_column), F.col("amount")))
        return [
            F.count_if(flag_column).alias(f"{flag_column}_count"),
            amount.alias(f"{flag_column}_amount"),
        ]

    monthly = facts.groupBy("measure", month_start("month").alias("month_start"))
    monthly = monthly.agg(*build_aggregates("reported"), *build_aggregates("current"))
    restated_amount = F.col("current_amount") - F.col("reported_amount")
    return monthly.withColumn("restated_amount", restated_amount.cast(MONEY_TOTAL))


def _with_arrival_dates(feeds: Feeds, feed: FeedSpec) -> DataFrame:
    records = drop_null_keys(feeds[feed], get_required_key_columns(feed))
    return records.withColumn("day", date_key("received_on")).withColumn(
        "since", key_month_number("day")
    )


def _payments(feeds: Feeds, calendar: Calendar) -> DataFrame:
    """Return one fact per payment.

    The date and amount are part of a payment's key, so only its first arrival matters.
    """
    records = _with_arrival_dates(feeds, REPAYMENTS)
    payments = calendar.within(records, "payment_date_key", F.col("payment_date"))
    month = key_month_number("payment_date_key")
    return (
        payments.groupBy(*FACT_REPAYMENT.key)
        .agg(F.min("since").alias("since"))
        .select(
            F.lit("repaid").alias("measure"),
            month.alias("month"),
            F.col("payment_amount").alias("amount"),
            (F.col("since") <= month).alias("reported"),
            F.lit(True).alias("current"),
        )
    )


def _loan_states(feeds: Feeds, calendar: Calendar) -> DataFrame:
    """Return an approved fact and a disbursed fact for each state of a loan.

    A state is valid from one month in which the loan's records arrived until the next such month.
    """
    loan_feeds = (ORIGINATIONS, DISBURSEMENTS)
    versions = union_all(
        _with_arrival_dates(feeds, feed).withColumn(
            feed.name, F.struct(feed.version_order)
        )
        for feed in loan_feeds
    )
    latest_version_aggs = (F.max(feed.name).alias(feed.name) for feed in loan_feeds)
    monthly_versions = versions.groupBy("loan_id", "since").agg(*latest_version_aggs)
    window = Window.partitionBy("loan_id").orderBy("since")
    states = monthly_versions.select(
        "since",
        F.lead("since").over(window).alias("until"),
        F.max(ORIGINATIONS.name).over(window).alias("applied"),
        F.max(DISBURSEMENTS.name).over(window).alias("released"),
    )
    date_columns = {
        "approved": origination_date(),
        "disbursed": F.col("released.disbursement_date"),
    }
    loans = calendar.with_keys(states.select("*", "applied.*"), date_columns).dropna(
        subset="approved"
    )

    def build_fact(measure: str, amount_column: str) -> Column:
        month = key_month_number(measure).alias("month")
        return F.struct(
            F.lit(measure).alias("measure"), month, F.col(amount_column).alias("amount")
        )

    facts = F.array(
        build_fact("approved", "loan_amount"),
        build_fact("disbursed", "released.disbursed_amount"),
    )
    month = F.col("month")
    is_current = F.isnull("until")
    is_valid_at_close = (F.col("since") <= month) & (
        is_current | (month < F.col("until"))
    )
    return loans.select("since", "until", F.inline(facts)).select(
        "measure",
        "month",
        "amount",
        is_valid_at_close.alias("reported"),
        is_current.alias("current"),
    )
