"""The star schema as a view over the feeds, for queries that need no persisted warehouse."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.dates import date_key
from lendmart.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_LOAN,
    FACT_REPAYMENT,
    Feeds,
    StarSchema,
    TableSpec,
)
from lendmart.operators.joins import choose_join_strategy
from lendmart.plans.balances import refresh_balances
from lendmart.plans.calendar import Calendar, CalendarRange
from lendmart.plans.records import build_loan_facts, get_latest_records, payment_facts
from lendmart.sources.landing import read_landed_feeds

# The date key used to filter each fact table and lay out its storage.
FACT_DATE_KEYS = {FACT_LOAN: "origination_date_key", FACT_REPAYMENT: "payment_date_key"}


def derive_star(feeds: Feeds, calendar: Calendar) -> StarSchema:
    """Derive the result of loading `feeds` into an empty warehouse, without surrogate keys.

    Nothing is persisted, and loans still have their opening balances: see `with_current_balances`.
    """
    builders = {
        DIM_DATE: lambda: calendar.days,
        DIM_CUSTOMER: lambda: get_latest_records(feeds.customers, CUSTOMERS),
        FACT_LOAN: lambda: build_loan_facts(
            feeds.originations, feeds.disbursements, calendar
        ),
        FACT_REPAYMENT: lambda: payment_facts(feeds.repayments, calendar),
    }

    def read_date_range(fact: TableSpec, start: date, end: date) -> DataFrame:
        """Build a fact table, pushing the date filter below deduplication for payments only.

        A payment's date is part of its key, whereas a loan's date can change with any newer record.
        """
        if fact is not FACT_REPAYMENT:
            return builders[fact]()
        records = feeds.repayments.filter(F.col("payment_date").between(start, end))
        return payment_facts(records, calendar)

    return StarSchema(lambda spec: builders[spec](), read_date_range)


def with_current_balances(star: StarSchema) -> StarSchema:
    return star.replacing({FACT_LOAN: refresh_balances(star.loans, star.payments)})


def build_loaded_star(spark: SparkSession, landing: str) -> StarSchema:
    """Build a landing area's star schema, for queries that ignore or recompute balances."""
    return derive_star(read_landed_feeds(spark, landing), CalendarRange(spark))


def build_current_star(spark: SparkSession, landing: str) -> StarSchema:
    """Build a landing area's star schema with all payments applied to the loan balances."""
    return with_current_balances(build_loaded_star(spark, landing))


def filter_star(
    star: StarSchema,
    customer_filter: Column | str | None = None,
    date_filter: Column | str | None = None,
) -> StarSchema:
    """Filter the dimensions and propagate each filter to both fact tables.

    Each fact is filtered on its own customer and date, so a payment may be kept without its loan.
    """
    if date_filter is not None:
        star = _filter_by_dates(star, star.dates.filter(date_filter))
    if customer_filter is None:
        return star
    customers = star.customers.filter(customer_filter)
    customer_ids = customers.select("customer_id")
    join = choose_join_strategy(customer_ids)
    facts = {
        fact: join(star[fact], customer_ids, ["customer_id"], "left_semi")
        for fact in FACT_DATE_KEYS
    }
    return star.replacing({DIM_CUSTOMER: customers, **facts})


def _filter_by_dates(star: StarSchema, days: DataFrame) -> StarSchema:
    """Restrict the date dimension and both fact tables to `days`.

    The date bounds are applied as literals, which, unlike a join, can be pushed down to the scans.
    """
    start, end = days.agg(F.min("calendar_date"), F.max("calendar_date")).first()

    def filter_fact(fact: TableSpec) -> DataFrame:
        if start is None:
            return star[fact].limit(0)
        key = FACT_DATE_KEYS[fact]
        in_range = F.col(key).between(date_key(F.lit(start)), date_key(F.lit(end)))
        date_keys = F.broadcast(days.select(F.col("date_key").alias(key)))
        return (
            star.open_days(fact, start, end)
            .filter(in_range)
            .join(date_keys, key, "left_semi")
        )

    return star.replacing(
        {DIM_DATE: days, **{fact: filter_fact(fact) for fact in FACT_DATE_KEYS}}
    )
