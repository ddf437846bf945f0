"""Incremental upserts of originations and disbursements into the loan fact table.

A state table holds the latest origination and disbursement per loan ID, from both batch loads and
streams. Either side of the join can therefore arrive arbitrarily late, and stale records are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.folders import ScratchFolder, materialize
from lendmart.functions.dates import key_to_date
from lendmart.model import DISBURSEMENTS, LOAN_ID, ORIGINATIONS, Feeds, FeedSpec, Field
from lendmart.operators.dedup import drop_null_keys
from lendmart.operators.rows import union_all
from lendmart.plans.records import build_loan_facts
from lendmart.sources.tables import DELETED
from lendmart.warehouse.incremental import LoanBalances, quarantine_unloadable
from lendmart.warehouse.store import Warehouse

_FEEDS_BY_SIDE = {"origination": ORIGINATIONS, "disbursement": DISBURSEMENTS}


def upsert_loans(
    warehouse: Warehouse,
    feeds: Feeds,
    tag: str,
    retry_loan_ids: DataFrame | None = None,
    screened: bool = False,
    opening_balances: bool = False,
) -> DataFrame:
    """Upsert and return the loans affected by `feeds` or listed in `retry_loan_ids`.

    Balances are computed from stored payments unless `opening_balances` is set. A loan is removed
    from the fact table for as long as its latest origination has no matching calendar date or,
    if `screened`, no known customer.
    """
    records = _union_loan_feeds(warehouse.spelled(feeds))
    if retry_loan_ids is not None:
        records = union_all([records, retry_loan_ids])
    with ScratchFolder(warehouse.spark, "loans") as scratch:
        latest_records = _fill_from_stored_loans(
            warehouse, _update_latest_records(warehouse, records, tag)
        )
        latest_records = materialize(latest_records, "newest", scratch)
        loan_ids = latest_records.select("loan_id")
        originations, disbursements = (
            drop_null_keys(latest_records, [side]).select("loan_id", f"{side}.*")
            for side in _FEEDS_BY_SIDE
        )
        if screened:
            originations = quarantine_unloadable(
                warehouse, originations, ORIGINATIONS, tag, scratch
            )
        loans = build_loan_facts(originations, disbursements, warehouse.calendar())
        if not opening_balances:
            loans = LoanBalances(warehouse).applied_to(loans, loan_ids)
        return warehouse.loans.apply(
            loan_ids.join(loans, "loan_id", "left"), _build_change_set, tag
        )


def _build_change_set(stored: DataFrame, loans: DataFrame) -> DataFrame:
    keyed_loans = loans.join(stored.select("loan_id", "loan_key"), "loan_id", "left")
    changes = keyed_loans.withColumn(DELETED, F.isnull("origination_date_key"))
    return changes.filter(~F.col(DELETED) | F.isnotnull("loan_key"))


def _union_loan_feeds(feeds: Feeds) -> DataFrame:
    """Union both loan feeds, packing each record into a struct that sorts in version order."""
    records = union_all(
        feeds[feed].select("loan_id", F.struct(feed.version_order).alias(side))
        for side, feed in _FEEDS_BY_SIDE.items()
    )
    return drop_null_keys(records, ["loan_id"])


def _update_latest_records(
    warehouse: Warehouse, records: DataFrame, tag: str
) -> DataFrame:
    """Merge `records` and any new staging snapshot into the state table; return the rows for `records`."""

    def get_latest_per_loan(*dfs: DataFrame) -> DataFrame:
        agg_exprs = (F.max(side).alias(side) for side in _FEEDS_BY_SIDE)
        return union_all(dfs).groupBy("loan_id").agg(*agg_exprs)

    fields = [Field(side, _version_type(feed)) for side, feed in _FEEDS_BY_SIDE.items()]
    table = warehouse.derived("newest_loan_records", [LOAN_ID, *fields], ["loan_id"])
    staging_versions = [
        warehouse.staging(feed).head() for feed in _FEEDS_BY_SIDE.values()
    ]
    if any(staging_versions) and not table.has(
        staged_tag := "staged-{}-{}".format(*staging_versions)
    ):
        staged = _union_loan_feeds(warehouse.spelled(warehouse.staged_feeds()))
        table.replace(get_latest_per_loan(table.read(), staged), staged_tag)

    expected_head = table.head()
    stored = table.lookup(records.select("loan_id"))
    return (
        stored
        if table.has(tag)
        else table.upsert(get_latest_per_loan(stored, records), tag, expected_head)
    )


def _fill_from_stored_loans(
    warehouse: Warehouse, latest_records: DataFrame
) -> DataFrame:
    """Fill in a missing origination or disbursement from the fact table, for loans that bypassed staging."""
    incomplete_records = latest_records.filter(
        " OR ".join(f"{side} IS NULL" for side in _FEEDS_BY_SIDE)
    )
    stored = warehouse.loans.lookup(incomplete_records.select("loan_id")).withColumns(
        {
            "approval_date": key_to_date("origination_date_key"),
            "disbursement_date": key_to_date("disbursement_date_key"),
            "loan_amount": F.col("approved_amount"),
        }
    )

    def build_struct(feed: FeedSpec) -> Column:
        values = (
            name if name in stored.columns else F.lit(None)
            for name in feed.version_order
        )
        return F.struct(*values).cast(_version_type(feed))

    fallback_records = stored.select(
        "loan_id", *(build_struct(f).alias(f.name) for f in _FEEDS_BY_SIDE.values())
    )
    coalesced_columns = (
        F.coalesce(side, feed.name).alias(side) for side, feed in _FEEDS_BY_SIDE.items()
    )
    return latest_records.join(fallback_records, "loan_id", "left").select(
        "loan_id", *coalesced_columns
    )


def _version_type(feed: FeedSpec) -> StructType:
    return StructType([feed.schema[name] for name in feed.version_order])
