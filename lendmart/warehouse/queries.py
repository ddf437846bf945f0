"""Run loads from a landing area into a scratch warehouse and return the stored results.

These are dry runs against the current feeds and never modify a real warehouse. The merge
queries split the feeds on `received_on` into an initial load and an incremental batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.money import coalesce_zero, total
from lendmart.model import (
    DISBURSEMENTS,
    FACT_LOAN,
    FACT_REPAYMENT,
    LOAN_ID,
    STAR_TABLES,
    TEXT,
    Feeds,
    Field,
    StarSchema,
    TableSpec,
    build_schema,
)
from lendmart.operators.merge import INSERTED, MERGE_ACTION, find_new_rows
from lendmart.operators.rows import union_all
from lendmart.plans.balances import flatten_balance_changes
from lendmart.plans.calendar import CalendarRange
from lendmart.plans.records import payment_facts
from lendmart.plans.star import derive_star, with_current_balances
from lendmart.sources.landing import read_landed_feeds, split_by_arrival
from lendmart.staging.deliveries import deliveries_from_landing, deliveries_from_feeds
from lendmart.warehouse import loads
from lendmart.warehouse.daily import run_daily_load, find_unfinished_load
from lendmart.warehouse.incremental import LoanBalances, upsert_payments
from lendmart.warehouse.key_register import register_payments
from lendmart.warehouse.store import Warehouse

# Default cutoff: rows received on or after this date form the incremental batch.
SECOND_DELIVERY_DATE = date(2025, 7, 1)
_DATE_KEYS = ("origination_date_key", "disbursement_date_key", "maturity_date_key")


def _control_totals(star: StarSchema) -> DataFrame:
    """Return row and distinct surrogate key counts per table, plus totals for the fact tables."""
    measures = {
        FACT_LOAN: [
            total("total_paid_amount").alias("paid_amount"),
            coalesce_zero(F.sum("default_flag")).alias("default_count"),
        ],
        FACT_REPAYMENT: [total("payment_amount").alias("paid_amount")],
    }

    def aggregate_table(spec: TableSpec) -> DataFrame:
        """Count distinct keys separately, to avoid shuffling partial sums with every key."""
        key = spec.surrogate_key
        key_count = (
            star[spec]
            .select(key)
            .repartition(key)
            .agg(F.count_distinct(key).alias("key_count"))
        )
        table_name = F.lit(spec.name).alias("table_name")
        row_count = F.count("*").alias("row_count")
        return (
            star[spec]
            .agg(table_name, row_count, *measures.get(spec, []))
            .crossJoin(F.broadcast(key_count))
        )

    return union_all(map(aggregate_table, STAR_TABLES)).select(
        "table_name", "row_count", "key_count", "paid_amount", "default_count"
    )


def load_dim_date(spark: SparkSession, landing: str) -> DataFrame:
    """Load the default calendar, extended to cover every application date."""
    warehouse = create_warehouse_with_calendar(spark)
    applications = read_landed_feeds(spark, landing).originations
    min_date, max_date = applications.agg(
        F.min("application_date"), F.max("application_date")
    ).first()
    if min_date is not None:
        loads.load_calendar(warehouse, min_date, max_date)
    return warehouse.dates.read()


def load_dim_customer(spark: SparkSession, landing: str) -> DataFrame:
    """Load the customer dimension: the latest record per customer, with a surrogate key."""
    customers = loads.load_customers(
        Warehouse.scratch(spark), read_landed_feeds(spark, landing)
    )
    return customers.drop(MERGE_ACTION)


def load_fact_loan(spark: SparkSession, landing: str) -> DataFrame:
    """Load the loan facts with their date keys, without applying any payments."""
    loans = loads.load_loans(
        create_warehouse_with_calendar(spark), read_landed_feeds(spark, landing)
    )
    return loans.select(FACT_LOAN.columns)


def load_fact_repayment(spark: SparkSession, landing: str) -> DataFrame:
    """Load the payment facts, deduplicated to the latest record per payment."""
    payments = loads.load_payments(
        create_warehouse_with_calendar(spark), read_landed_feeds(spark, landing)
    )
    return payments.select(FACT_REPAYMENT.columns)


def refresh_loan_status(spark: SparkSession, landing: str) -> DataFrame:
    """Return every loan with its total paid, outstanding principal, status and default flag."""
    warehouse = _create_warehouse_with_loans(spark, read_landed_feeds(spark, landing))
    return warehouse.loans.read().select(FACT_LOAN.business_columns)


def merge_dim_customer(
    spark: SparkSession, landing: str, cutoff: date = SECOND_DELIVERY_DATE
) -> DataFrame:
    """Return the dimension after an incremental merge, with merge actions and previous keys."""
    warehouse = Warehouse.scratch(spark)
    initial, incremental = split_by_arrival(read_landed_feeds(spark, landing), cutoff)
    existing = loads.load_customers(warehouse, initial)
    merged = loads.load_customers(warehouse, incremental, changes_only=True)
    key, *other_columns = merged.columns
    previous_keys = existing.select("customer_id", F.col(key).alias("previous_key"))
    return merged.join(previous_keys, "customer_id", "left").select(
        key, "previous_key", *other_columns
    )


def merge_fact_loan(
    spark: SparkSession, landing: str, cutoff: date = SECOND_DELIVERY_DATE
) -> DataFrame:
    """Return the loans after merging later applications, before statuses are refreshed."""
    feeds = read_landed_feeds(spark, landing)
    initial, incremental = split_by_arrival(feeds, cutoff)
    incremental = incremental.replacing({DISBURSEMENTS: feeds.disbursements})
    return loads.load_loans(
        _create_warehouse_with_loans(spark, initial), incremental, changes_only=True
    )


def merge_fact_repayment(
    spark: SparkSession, landing: str, cutoff: date = SECOND_DELIVERY_DATE
) -> DataFrame:
    """Merge new, late-arriving and corrected payments; return all rows with their merge action."""
    warehouse = create_warehouse_with_calendar(spark)
    initial, incremental = split_by_arrival(read_landed_feeds(spark, landing), cutoff)
    loads.load_payments(warehouse, initial)
    merged = loads.load_payments(warehouse, incremental, changes_only=True)
    return merged.select(*FACT_REPAYMENT.columns, MERGE_ACTION)


def merge_repayments_replay_safe(
    spark: SparkSession, landing: str, cutoff: date = SECOND_DELIVERY_DATE
) -> DataFrame:
    """Return the payments after merging the same batch twice with null-safe amount matching."""
    warehouse = create_warehouse_with_calendar(spark)
    initial, incremental = split_by_arrival(read_landed_feeds(spark, landing), cutoff)
    for batch in (initial, incremental, incremental):
        loads.load_payments(
            warehouse, batch, changes_only=True, match_null_amounts=True
        )
    return warehouse.payments.read().select(FACT_REPAYMENT.columns)


def assign_repayment_keys(
    spark: SparkSession, landing: str, cutoff: date = SECOND_DELIVERY_DATE
) -> DataFrame:
    """Assign gapless, deterministic payment sequence numbers that continue across batches."""
    warehouse = Warehouse.scratch(spark)
    calendar = CalendarRange(spark)
    initial, incremental = split_by_arrival(read_landed_feeds(spark, landing), cutoff)
    register_payments(warehouse, payment_facts(initial.repayments, calendar), load_no=1)
    return register_payments(
        warehouse, payment_facts(incremental.repayments, calendar), load_no=2
    )


def refresh_changed_loans(
    spark: SparkSession, landing: str, cutoff: date = date(2025, 12, 1)
) -> DataFrame:
    """Return the old and new balances of loans changed by payments received since `cutoff`."""
    warehouse = create_warehouse_with_calendar(spark)
    feeds = read_landed_feeds(spark, landing)
    initial, incremental = split_by_arrival(feeds, cutoff)
    loads.load_loans(warehouse, feeds)
    loads.refresh_statuses(warehouse)
    balances = LoanBalances(warehouse)
    balances.update(
        upsert_payments(warehouse, initial.repayments, "earlier"), "earlier"
    )
    changed = balances.update(
        upsert_payments(warehouse, incremental.repayments, "later"), "later"
    )
    return flatten_balance_changes(changed, "old_", "new_")


def extend_calendar_backfill(
    spark: SparkSession,
    landing: str,
    start: date = date(2019, 1, 1),
    end: date = date(2060, 12, 31),
) -> DataFrame:
    """Extend the calendar and reload loans; return those inserted or with backfilled date keys."""
    warehouse = create_warehouse_with_calendar(spark)
    feeds = read_landed_feeds(spark, landing)
    before = loads.load_loans(warehouse, feeds)
    loads.load_calendar(warehouse, start, end)
    after = loads.load_loans(warehouse, feeds)
    change_kind = F.when(F.col(MERGE_ACTION) == INSERTED, INSERTED).otherwise(
        "keys_filled"
    )
    changed = find_new_rows(after, before, ["loan_key", *_DATE_KEYS], null_safe=True)
    return changed.select("loan_id", change_kind.alias("change_kind"), *_DATE_KEYS)


def create_warehouse_with_calendar(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse containing only the default calendar."""
    warehouse = Warehouse.scratch(spark)
    loads.load_calendar(warehouse)
    return warehouse


def _create_warehouse_with_loans(spark: SparkSession, feeds: Feeds) -> Warehouse:
    """Create a scratch warehouse with refreshed loans. Payments are aggregated but not stored."""
    warehouse = create_warehouse_with_calendar(spark)
    star = with_current_balances(derive_star(feeds, warehouse.calendar()))
    warehouse.loans.merge(star.loans)
    return warehouse
