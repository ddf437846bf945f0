"""Incremental upserts that apply small batches without rewriting warehouse tables.

Unlike snapshot loads, these overwrite a stored record only with a newer one and use null-safe
matching on amounts, so batches may be duplicated or arrive out of order. Every table commits a
batch's tag at most once, so a partially applied batch can be retried safely.
"""

from collections.abc import Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import ScratchFolder, materialize
from lendmart.functions.status import PaymentTotals
from lendmart.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_REPAYMENT,
    ID,
    LOAN_ID,
    MONEY_TOTAL,
    REPAYMENTS,
    FeedSpec,
    Field,
)
from lendmart.operators.joins import lookup_join
from lendmart.operators.merge import PREVIOUS, newer_rows, update_from
from lendmart.operators.rows import union_all
from lendmart.plans.balances import find_changed_balances, current_balance_columns
from lendmart.plans.records import get_latest_records
from lendmart.plans.screening import (
    UNKNOWN_CUSTOMER,
    screen_records,
    build_unknown_customer_check,
)
from lendmart.warehouse.loads import prepare_incoming_payments
from lendmart.warehouse.store import Warehouse

_SUM_FIELDS = (
    Field("payment_count", ID),
    Field("paid", MONEY_TOTAL),
    Field("principal", MONEY_TOTAL),
    Field("late_count", ID),
    Field("missed_count", ID),
)


def upsert_customers(warehouse: Warehouse, records: DataFrame, tag: str) -> DataFrame:
    """Upsert new and changed customers, and return them with their `PREVIOUS` values."""
    find_newer_rows = partial(
        newer_rows, keys=DIM_CUSTOMER.key, order=CUSTOMERS.version_order
    )
    return warehouse.customers.apply(
        get_latest_records(records, CUSTOMERS), find_newer_rows, tag
    )


def upsert_payments(warehouse: Warehouse, records: DataFrame, tag: str) -> DataFrame:
    """Upsert new and corrected payments, and return them with their `PREVIOUS` values."""
    find_newer_rows = partial(
        newer_rows, keys=FACT_REPAYMENT.key, order=REPAYMENTS.version_order
    )
    return warehouse.payments.apply(
        prepare_incoming_payments(warehouse, records), find_newer_rows, tag
    )


def quarantine_unloadable(
    warehouse: Warehouse,
    records: DataFrame,
    feed: FeedSpec,
    tag: str,
    scratch: ScratchFolder,
) -> DataFrame:
    """Quarantine the loans or payments that a daily load would skip, and return the rest."""
    customers = warehouse.customers.lookup(records.select("customer_id"))
    # Materialize so that each use of the screened records doesn't recompute the lookup.
    known_customer_ids = materialize(customers.select("customer_id"), "known", scratch)
    unknown_customer_check = build_unknown_customer_check(
        known_customer_ids, records, scratch=scratch
    )
    loadable, skipped = screen_records(
        records, feed, warehouse.calendar(), unknown_customer_check
    )
    warehouse.skipped_by_streams.append(skipped, f"{tag}.{feed.name}")
    return loadable


def find_releasable_entries(
    warehouse: Warehouse, customer_changes: DataFrame
) -> DataFrame:
    """Return the batch and streaming quarantine entries whose customer was just inserted."""
    new_customer_ids = customer_changes.filter(F.isnull(PREVIOUS)).select("customer_id")
    quarantined = warehouse.skipped.read().unionByName(
        warehouse.skipped_by_streams.read()
    )
    orphaned = quarantined.filter(F.col("reason") == UNKNOWN_CUSTOMER)
    return lookup_join(orphaned, new_customer_ids, ["customer_id"], "left_semi")


class PaymentView(Protocol):
    """A materialized view maintained incrementally from changes to the payment table."""

    def update(self, changes: DataFrame, tag: str) -> DataFrame:
        """Apply the changes returned by `upsert_payments` and return the rewritten rows."""

    def follow_loans(self, loans: DataFrame, tag: str) -> None:
        """Handle inserted, updated or deleted loans. This is a no-op for most views."""

    def read(self) -> DataFrame:
        """Return the current contents of the view."""


class PaymentAggregateView:
    """Materialized payment counts and `PaymentTotals` per group.

    Each batch adds its new values and subtracts the previous ones, which avoids scanning payment
    history. The aggregates carry the tag of the payment write they reflect, and are fully rebuilt
    only if they missed a write, such as a snapshot load.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, group_by: Mapping[Field, Column]
    ):
        self._payments = warehouse.payments
        self._groups = [expr.alias(field.name) for field, expr in group_by.items()]
        self._keys = [field.name for field in group_by]
        self._table = warehouse.derived(name, (*group_by, *_SUM_FIELDS), self._keys)

    def read(self) -> DataFrame:
        return self._table.read()

    def of(self, lookup_keys: DataFrame) -> DataFrame:
        """Return current aggregates for at least the groups whose first key is in `lookup_keys`."""
        if (tags := self._payments.tags()) and not self._table.has(tags[-1]):
            return self._rebuilt(tags[-1])
        return self._table.lookup(lookup_keys)

    def update(self, changes: DataFrame, tag: str) -> DataFrame:
        """Apply `changes` and return aggregates for at least the groups whose first key they affect."""
        *earlier_tags, latest_tag = self._payments.tags()
        if latest_tag != tag or (
            earlier_tags and not self._table.has(earlier_tags[-1])
        ):
            return self._rebuilt(latest_tag)
        previous_rows = changes.filter(F.col(PREVIOUS).isNotNull())
        previous_rows = previous_rows.select(*self._payments.spec.key, f"{PREVIOUS}.*")
        additions = self._signed(changes, 1)
        retractions = self._signed(previous_rows, -1)
        expected_head = self._table.head()
        stored = self._table.lookup(additions.select(self._keys[0]))
        return self._table.upsert(
            self._summed(union_all([stored, additions, retractions])),
            tag,
            expected_head,
        )

    def _rebuilt(self, tag: str) -> DataFrame:
        if not self._table.has(tag):
            self._table.replace(
                self._summed(self._signed(self._payments.read(), 1)), tag
            )
        return self._table.read()

    def _signed(self, payments: DataFrame, sign: int) -> DataFrame:
        measures = {"payment_count": F.lit(1), **PaymentTotals.contributions()}
        signed_measures = [
            (expr if sign > 0 else -expr).alias(name) for name, expr in measures.items()
        ]
        return payments.select(*self._groups, *signed_measures)

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._keys).agg(
            *(F.sum(f.name).alias(f.name) for f in _SUM_FIELDS)
        )


class LoanBalances(PaymentView):
    """Keeps the balances and statuses in the loan fact table in sync with the payment table.

    Only loans with payments are updated, so refresh loan statuses before using this view.
    """

    def __init__(self, warehouse: Warehouse):
        self._loans = warehouse.loans
        self._sums = PaymentAggregateView(
            warehouse, "loan_sums", {LOAN_ID: F.col("loan_id")}
        )

    def read(self) -> DataFrame:
        return self._loans.read()

    def update(self, changes: DataFrame, tag: str) -> DataFrame:
        """Upsert the changed loans and return them with their `PREVIOUS` balances."""
        totals = self._sums.update(changes, tag)
        expected_head = self._loans.head()
        affected_loans = self._loans.lookup(totals.select("loan_id"))
        return self._loans.upsert(
            find_changed_balances(affected_loans, totals), tag, expected_head
        )

    def applied_to(self, loans: DataFrame, loan_ids: DataFrame) -> DataFrame:
        """Return `loans` with balances computed from stored payments. `loan_ids` must cover them all."""
        return update_from(
            loans, self._sums.of(loan_ids), ["loan_id"], current_balance_columns()
        )
