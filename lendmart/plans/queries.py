"""Queries that compute intermediate load results directly from a landing area."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.model import DISBURSEMENTS, ORIGINATIONS
from lendmart.plans.balances import refresh_balances, rollup_payments
from lendmart.plans.calendar import CalendarRange
from lendmart.plans.case_folding import (
    normalize_feed_loan_ids,
    normalize_payment_statuses,
)
from lendmart.plans.records import get_latest_records
from lendmart.plans.star import derive_star, build_loaded_star
from lendmart.sources.landing import read_landed_feeds, read_landed


def latest_originations(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest version and record count of each application, loadable or not."""
    records = read_landed(spark, landing, ORIGINATIONS)
    return get_latest_records(records, ORIGINATIONS, count_as="record_count")


def latest_disbursements(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest disbursement record and the record count for each loan id."""
    records = read_landed(spark, landing, DISBURSEMENTS)
    return get_latest_records(records, DISBURSEMENTS, count_as="record_count")


def repayment_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate payments, principal, interest, fees, and late and missed counts by loan id."""
    return rollup_payments(build_loaded_star(spark, landing).payments)


def loan_status_ignoring_case(spark: SparkSession, landing: str) -> DataFrame:
    """Compute loan balances and statuses as a case-insensitive database would."""
    star = derive_star(
        normalize_feed_loan_ids(read_landed_feeds(spark, landing)), CalendarRange(spark)
    )
    return refresh_balances(star.loans, normalize_payment_statuses(star.payments))
