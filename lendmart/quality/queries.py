"""Queries that run data quality checks, audits and profiles against a landing area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.model import DISBURSEMENTS, FACT_LOAN, FACT_REPAYMENT
from lendmart.operators.merge import upsert
from lendmart.plans.calendar import FIRST_DAY, CalendarRange
from lendmart.plans.screening import screen_feeds
from lendmart.plans.star import derive_star, build_loaded_star, with_current_balances
from lendmart.quality import audits, feed_checks, profiles, star_checks
from lendmart.sources.landing import read_landed_feeds, split_by_arrival
from lendmart.warehouse.loads import DERIVED_LOAN_COLUMNS
from lendmart.warehouse.queries import SECOND_DELIVERY_DATE
from lendmart.warehouse.store import Warehouse


def check_staging_constraints(spark: SparkSession, landing: str) -> DataFrame:
    """Return the not-null and maximum length violations that staging would reject."""
    return feed_checks.find_staging_violations(read_landed_feeds(spark, landing))


def check_duplicate_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Return duplicate record and loan ids, distinguishing exact duplicates from conflicts."""
    return feed_checks.find_duplicate_keys(read_landed_feeds(spark, landing))


def reconcile_row_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Break down each feed's row count into missing-key, superseded, skipped and loaded rows."""
    return feed_checks.reconcile_rows(
        read_landed_feeds(spark, landing), CalendarRange(spark)
    )


def check_calendar_coverage(
    spark: SparkSession,
    landing: str,
    start: date = FIRST_DAY,
    end: date = date(2035, 12, 31),
) -> DataFrame:
    """Return the default calendar's gaps among dates used by a feed or in [start, end]."""
    return feed_checks.find_calendar_gaps(
        read_landed_feeds(spark, landing), CalendarRange(spark), start, end
    )


def skipped_fact_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantine and return the records that the fact loads skip, with reason and amount."""
    _, skipped = screen_feeds(read_landed_feeds(spark, landing), CalendarRange(spark))
    return Warehouse.scratch(spark).skipped.replace(skipped).drop("repayment")


def check_foreign_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Return the customer, loan and date foreign keys that would be orphaned in the warehouse."""
    return star_checks.find_foreign_key_violations(build_loaded_star(spark, landing))


def check_stale_loans(
    spark: SparkSession, landing: str, cutoff: date = SECOND_DELIVERY_DATE
) -> DataFrame:
    """Return the loans that are stale after a batch is upserted but before the status refresh."""
    feeds = read_landed_feeds(spark, landing)
    calendar = CalendarRange(spark)
    prior_feeds, new_batch = split_by_arrival(feeds, cutoff)
    existing = with_current_balances(derive_star(prior_feeds, calendar))
    incoming = derive_star(
        new_batch.replacing({DISBURSEMENTS: feeds.disbursements}), calendar
    )
    merged = {
        FACT_LOAN: upsert(
            existing.loans, incoming.loans, FACT_LOAN.key, DERIVED_LOAN_COLUMNS
        ),
        FACT_REPAYMENT: upsert(
            existing.payments, incoming.payments, FACT_REPAYMENT.key
        ),
    }
    return star_checks.stale_loans(existing.replacing(merged))


def superseded_repayments(spark: SparkSession, landing: str) -> DataFrame:
    """Return the payment records dropped by deduplication, each with the retained record."""
    repayments = read_landed_feeds(spark, landing).repayments
    return audits.find_superseded_payments(repayments, CalendarRange(spark))


def application_amendments(spark: SparkSession, landing: str) -> DataFrame:
    """Return the old and new value of each application change, which the loan fact overwrites."""
    return audits.find_application_amendments(
        read_landed_feeds(spark, landing).originations
    )


def check_disbursement_tranches(spark: SparkSession, landing: str) -> DataFrame:
    """Return loans disbursed in multiple tranches. The warehouse counts only the latest tranche."""
    disbursements = read_landed_feeds(spark, landing).disbursements
    return audits.find_multi_tranche_loans(
        build_loaded_star(spark, landing).loans, disbursements
    )


def check_restated_payments(spark: SparkSession, landing: str) -> DataFrame:
    """Return payment records counted more than once because a key value was restated."""
    return audits.find_restated_payments(build_loaded_star(spark, landing).payments)


def check_customer_mismatch(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize disbursements and repayments whose customer is not the loan's borrower."""
    disbursements = read_landed_feeds(spark, landing).disbursements
    return audits.find_third_party_transactions(
        build_loaded_star(spark, landing), disbursements
    )


def approx_feed_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Return row, null, blank and approximate distinct counts for every feed column."""
    return profiles.profile_feeds(read_landed_feeds(spark, landing))


def approx_busiest_accounts(
    spark: SparkSession, landing: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent loans and customers (heavy hitters) in the repayment feed."""
    return profiles.find_busiest_accounts(
        read_landed_feeds(spark, landing).repayments, min_share
    )
