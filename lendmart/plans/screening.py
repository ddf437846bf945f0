"""Identify the feed records that the fact loads skip, with a reason for each."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import ScratchFolder, materialize
from lendmart.model import DISBURSEMENTS, ORIGINATIONS, REPAYMENTS, Feeds, FeedSpec
from lendmart.operators.joins import fits_broadcast, lookup_join
from lendmart.operators.merge import find_new_rows
from lendmart.operators.rows import union_all
from lendmart.plans.calendar import Calendar
from lendmart.plans.records import get_latest_records, origination_date

MISSING_KEY = "missing_key"
MISSING_DATE = "missing_date"
OUTSIDE_CALENDAR = "outside_calendar"
UNKNOWN_CUSTOMER = "unknown_customer"
NO_LOAN = "no_loan"

_AMOUNT_COLUMNS = {
    ORIGINATIONS: "loan_amount",
    DISBURSEMENTS: "disbursed_amount",
    REPAYMENTS: "payment_amount",
}

# Adds an `is_stranger` column that is true when the record's customer is not in the dimension.
UnknownCustomerCheck = Callable[[DataFrame], DataFrame]


def build_unknown_customer_check(
    customers: DataFrame, *dfs: DataFrame, scratch: ScratchFolder | None = None
) -> UnknownCustomerCheck:
    """Build a check that flags rows of `dfs` with no match in `customers`, without shuffling them.

    If the dimension's ids are too large to broadcast, a single pass over the customer ids in `dfs`
    finds the unknown ones, which are normally few.
    """
    known_ids = customers.select("customer_id")
    if fits_broadcast(known_ids):
        flags = F.broadcast(known_ids.withColumn("is_stranger", F.lit(False)))
        return lambda df: df.join(flags, "customer_id", "left").fillna(
            True, "is_stranger"
        )
    referenced_ids = union_all(df.select("customer_id") for df in dfs).distinct()
    unknown_ids = materialize(
        find_new_rows(referenced_ids, known_ids, ["customer_id"]), "strangers", scratch
    )
    flags = unknown_ids.withColumn("is_stranger", F.lit(True))
    return lambda df: lookup_join(df, flags, ["customer_id"], "left", null_safe=True)


def screen_feeds(
    feeds: Feeds, calendar: Calendar, customer_check: UnknownCustomerCheck | None = None
) -> tuple[Feeds, DataFrame]:
    """Return the feeds with invalid loans and payments removed, and the quarantine entries.

    Only a loan's latest origination and disbursement are validated, because the load never falls
    back to older ones. With `customer_check`, unknown customers' loans and payments are skipped too.
    """
    applications = get_latest_records(feeds.originations, ORIGINATIONS)
    loans, skipped_loans = screen_records(
        applications, ORIGINATIONS, calendar, customer_check
    )
    payments, skipped_payments = screen_records(
        feeds.repayments, REPAYMENTS, calendar, customer_check
    )
    disbursements = get_latest_records(feeds.disbursements, DISBURSEMENTS)
    skipped = [
        skipped_loans,
        skipped_payments,
        _to_quarantine_entries(
            find_new_rows(disbursements, loans, ["loan_id"]),
            DISBURSEMENTS,
            F.lit(NO_LOAN),
        ),
        *(
            _to_quarantine_entries(
                feeds[feed].filter(F.isnull("loan_id")), feed, F.lit(MISSING_KEY)
            )
            for feed in (ORIGINATIONS, DISBURSEMENTS)
        ),
    ]
    return feeds.replacing({ORIGINATIONS: loans, REPAYMENTS: payments}), union_all(
        skipped
    )


def screen_records(
    df: DataFrame,
    feed: FeedSpec,
    calendar: Calendar,
    customer_check: UnknownCustomerCheck | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into loadable records and quarantine entries with the first matching reason."""
    is_missing_key = F.isnull("loan_id")
    if "customer_id" in feed.key:
        is_missing_key |= F.isnull("customer_id")
    business_date = _business_date(feed)
    reason = (
        F.when(is_missing_key, MISSING_KEY)
        .when(business_date.isNull(), MISSING_DATE)
        .when(F.isnull("date_key"), OUTSIDE_CALENDAR)
    )
    if customer_check is not None:
        df = customer_check(df)
        reason = reason.when(F.col("is_stranger"), UNKNOWN_CUSTOMER)
    with_date_key = calendar.with_keys(df, {"date_key": business_date})
    loadable = with_date_key.filter(reason.isNull()).select(feed.columns)
    return loadable, _to_quarantine_entries(
        with_date_key.filter(reason.isNotNull()), feed, reason
    )


def _business_date(feed: FeedSpec) -> Column:
    if feed is ORIGINATIONS:
        return origination_date()
    return F.col("disbursement_date" if feed is DISBURSEMENTS else "payment_date")


def _to_quarantine_entries(df: DataFrame, feed: FeedSpec, reason: Column) -> DataFrame:
    """Convert skipped records to the quarantine schema.

    A payment skipped only for an unknown customer keeps its full record, so that it can be loaded
    once the customer arrives.
    """
    repayment = F.lit(None).cast(REPAYMENTS.schema)
    if feed is REPAYMENTS:
        repayment = F.when(reason == UNKNOWN_CUSTOMER, F.struct(*feed.columns))
    return df.select(
        F.lit(feed.name).alias("source_table"),
        F.col(feed.record_id).alias("record_id"),
        "loan_id",
        "customer_id",
        _business_date(feed).alias("business_date"),
        F.col(_AMOUNT_COLUMNS[feed]).alias("amount"),
        reason.alias("reason"),
        repayment.alias("repayment"),
    )
