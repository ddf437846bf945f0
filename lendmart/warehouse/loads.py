"""The five load steps. Each writes one table and returns its stored contents.

Passing a `tag` makes a step idempotent. Use `changes_only` when the input is much smaller than
the table, to avoid rewriting unchanged rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.model import CUSTOMERS, Feeds
from lendmart.operators.merge import insert_missing
from lendmart.plans.balances import refresh_balances
from lendmart.plans.calendar import FIRST_DAY, LAST_DAY, build_calendar_days
from lendmart.plans.case_folding import normalize_loan_id, normalize_payment_statuses
from lendmart.plans.records import (
    build_loan_facts,
    newest_payments,
    get_latest_records,
    build_payment_versions,
)
from lendmart.warehouse.store import Warehouse
from lendmart.warehouse.surrogate_tables import Incoming

# These columns are preserved when a loan is reloaded; only the status refresh updates them.
DERIVED_LOAN_COLUMNS = ("total_paid_amount", "outstanding_principal", "default_flag")


def load_calendar(
    warehouse: Warehouse,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    tag: str | None = None,
) -> DataFrame:
    """Insert any missing dates from `start` through `end` into the date dimension."""
    table = warehouse.dates
    days = build_calendar_days(warehouse.spark, start, end)
    days = days.withColumn("added_by_load", F.lit(table.versions.next_number()))
    expected_head = table.head()
    return table.replace(
        insert_missing(table.read(), days, ["date_key"]), tag, expected_head
    )


def load_customers(
    warehouse: Warehouse,
    staged: Feeds,
    tag: str | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Upsert the latest staged record for each customer."""
    customers = get_latest_records(staged.customers, CUSTOMERS)
    return warehouse.customers.merge(customers, tag, changes_only=changes_only)


def load_loans(
    warehouse: Warehouse,
    staged: Feeds,
    tag: str | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Insert new loans and update the terms of existing ones.

    A reloaded loan reverts to its application status until `refresh_statuses` runs, and loses its
    disbursed amount unless its disbursement is also staged.
    """
    staged = warehouse.spelled(staged)
    loans = build_loan_facts(
        staged.originations, staged.disbursements, warehouse.calendar()
    )
    return warehouse.loans.merge(
        loans, tag, DERIVED_LOAN_COLUMNS, changes_only=changes_only
    )


def load_payments(
    warehouse: Warehouse,
    staged: Feeds,
    tag: str | None = None,
    changes_only: bool = False,
    match_null_amounts: bool = False,
) -> DataFrame:
    """Insert new payments and update the amount breakdown and status of existing ones.

    As in SQL, null amounts never match, so every load that stages such a payment inserts a
    duplicate. Set `match_null_amounts` to use null-safe matching instead.
    """
    payments = prepare_incoming_payments(warehouse, staged.repayments)
    return warehouse.payments.merge(
        payments, tag, null_safe=match_null_amounts, changes_only=changes_only
    )


def prepare_incoming_payments(warehouse: Warehouse, records: DataFrame) -> Incoming:
    """Prepare deduplicated payments using the warehouse's calendar and case-sensitivity setting."""
    if not warehouse.ignores_case():
        return Incoming(
            build_payment_versions(records, warehouse.calendar()), newest_payments
        )
    versions = build_payment_versions(normalize_loan_id(records), warehouse.calendar())
    return Incoming(
        versions, lambda df: normalize_payment_statuses(newest_payments(df))
    )


def refresh_statuses(warehouse: Warehouse, tag: str | None = None) -> DataFrame:
    """Recompute the balances and status of every stored loan from the stored payments."""
    expected_head = warehouse.loans.head()
    loans = refresh_balances(warehouse.loans.read(), warehouse.payments.read())
    return warehouse.loans.replace(loans, tag, expected_head)
