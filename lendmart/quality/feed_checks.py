"""Data quality checks for the feeds, run before a load or on their own."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.functions.money import coalesce_zero
from lendmart.model import (
    CUSTOMERS,
    DISBURSEMENTS,
    FEEDS,
    ORIGINATIONS,
    REPAYMENTS,
    Feeds,
    FeedSpec,
    ValidationError,
)
from lendmart.operators.constraints import find_column_violations, duplicate_keys
from lendmart.operators.dedup import latest_by_key, drop_null_keys
from lendmart.operators.joins import lookup_join
from lendmart.operators.rows import union_all
from lendmart.plans.calendar import Calendar, build_calendar_days
from lendmart.plans.records import get_required_key_columns, origination_date

# Columns that are each expected to be unique within their feed.
_UNIQUE_COLUMNS = {
    CUSTOMERS: ("customer_id",),
    ORIGINATIONS: ("loan_origination_id", "loan_id"),
    DISBURSEMENTS: ("disbursement_id", "loan_id"),
    REPAYMENTS: ("repayment_id",),
}
_BUSINESS_DATE_COLUMNS = {
    ORIGINATIONS: ("application_date", "approval_date"),
    DISBURSEMENTS: ("disbursement_date",),
    REPAYMENTS: ("payment_date",),
}


def count_feed_rows(feeds: Feeds) -> DataFrame:
    """Return the row count of each feed; 0 means the source delivered no data."""
    return union_all(
        feeds[feed].agg(
            F.lit(feed.name).alias("source_table"), F.count("*").alias("row_count")
        )
        for feed in FEEDS
    )


def require_non_empty(staged_feeds: Feeds) -> None:
    """Raise `ValidationError` listing the empty staging tables, if there are any."""
    if empty_tables := [feed.name for feed in FEEDS if staged_feeds[feed].isEmpty()]:
        raise ValidationError(f"Staging is empty for {', '.join(empty_tables)}")


def find_staging_violations(feeds: Feeds) -> DataFrame:
    """Return one row per not-null or maximum length violation."""
    return union_all(
        find_column_violations(feeds[feed], feed).select(
            F.lit(feed.name).alias("source_table"),
            F.col(feed.record_id).alias("record_id"),
            "received_on",
            "column_name",
            "violation",
            "max_length",
            "actual_length",
        )
        for feed in FEEDS
    )


def find_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Return ids that occur more than once. `version_count` is 1 for exact duplicates."""

    def count_duplicates(feed: FeedSpec, column: str) -> DataFrame:
        """Count rows and versions per duplicate id, shuffling full rows only for those ids."""
        duplicate_ids = duplicate_keys(
            drop_null_keys(feeds[feed], [column]), [column]
        ).select(column)
        duplicates = lookup_join(
            feeds[feed], materialize(duplicate_ids, "ids"), [column], "left_semi"
        )
        versions = duplicates.groupBy(feed.columns).count()
        key_counts = versions.groupBy(column).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("version_count")
        )
        return key_counts.select(
            F.lit(feed.name).alias("source_table"),
            F.lit(column).alias("key_column"),
            F.col(column).cast("string").alias("key_value"),
            "row_count",
            "version_count",
        )

    return union_all(
        count_duplicates(feed, column)
        for feed, columns in _UNIQUE_COLUMNS.items()
        for column in columns
    )


def reconcile_rows(feeds: Feeds, calendar: Calendar) -> DataFrame:
    """Break down each feed's row count into missing-key, superseded, skipped and loaded rows."""

    def deduplicate(feed: FeedSpec) -> DataFrame:
        records = feeds[feed].select(feed.columns)
        return latest_by_key(records, feed.key, feed.version_order, count_as="records")

    has_date_key = F.col("date_key").isNotNull()
    loans = calendar.with_keys(
        deduplicate(ORIGINATIONS), {"date_key": origination_date()}
    )
    disbursements = deduplicate(DISBURSEMENTS).join(
        loans.select("loan_id", "date_key"), "loan_id", "left"
    )
    payments = calendar.with_keys(
        deduplicate(REPAYMENTS), {"date_key": F.col("payment_date")}
    )
    return union_all(
        [
            _reconcile_feed(CUSTOMERS, deduplicate(CUSTOMERS), F.lit(True)),
            _reconcile_feed(ORIGINATIONS, loans, has_date_key),
            _reconcile_feed(DISBURSEMENTS, disbursements, has_date_key),
            _reconcile_feed(REPAYMENTS, payments, has_date_key),
        ]
    )


def _reconcile_feed(feed: FeedSpec, keys: DataFrame, is_loadable: Column) -> DataFrame:
    has_key = reduce(and_, map(F.isnotnull, get_required_key_columns(feed)))
    record_count = F.col("records")
    return keys.agg(
        F.lit(feed.name).alias("source_table"),
        coalesce_zero(F.sum(record_count)).alias("staged_rows"),
        coalesce_zero(F.sum(F.when(~has_key, record_count))).alias("missing_key_rows"),
        coalesce_zero(F.sum(F.when(has_key, record_count - 1))).alias(
            "superseded_rows"
        ),
        F.count_if(has_key & ~is_loadable).alias("skipped_rows"),
        F.count_if(has_key & is_loadable).alias("loaded_rows"),
    )


def find_calendar_gaps(
    feeds: Feeds, calendar: Calendar, start: date, end: date
) -> DataFrame:
    """Return ranges of dates missing from the calendar but used by a feed or in [start, end]."""
    feed_dates = [
        feeds[feed].select(F.col(column).alias("calendar_date"), F.lit(1).alias("uses"))
        for feed, columns in _BUSINESS_DATE_COLUMNS.items()
        for column in columns
    ]
    expected_dates = build_calendar_days(calendar.days.sparkSession, start, end).select(
        "calendar_date"
    )
    required_dates = union_all([*feed_dates, expected_dates])
    missing_dates = (
        required_dates.filter(F.col("calendar_date").isNotNull())
        .join(
            F.broadcast(calendar.days.select("calendar_date")),
            "calendar_date",
            "left_anti",
        )
        .groupBy("calendar_date")
        .agg(F.count("uses").alias("uses"))
    )
    # Gaps and islands: with one row per missing date, consecutive dates share (date - row number).
    gap_id = F.unix_date("calendar_date") - F.row_number().over(
        Window.orderBy("calendar_date")
    )
    return (
        missing_dates.withColumn("run", gap_id)
        .groupBy("run")
        .agg(
            F.min("calendar_date").alias("gap_start"),
            F.max("calendar_date").alias("gap_end"),
            F.count("*").alias("day_count"),
            F.sum("uses").alias("value_count"),
        )
        .drop("run")
    )
