"""Test the warehouse load rules on cases small enough to verify by hand."""

import random
from datetime import date
from decimal import Decimal

import pytest

from lendmart.functions.status import BALANCE_COLUMNS
from lendmart.model import FEEDS, ValidationError
from lendmart.quality.star_checks import grain_violations, stale_loans
from lendmart.warehouse import loads
from tests.support import (
    make_customer,
    make_disbursement,
    make_feeds,
    make_origination,
    payment,
    collect_rows,
    make_star,
)

# (disbursed, principal repaid, late count, missed count) -> (outstanding, status, default flag)
STATUS_CASES = {
    (1000, None, 0, 0): (1000, "Active", 0),
    (1000, 200, 1, 0): (800, "Active", 0),
    (1000, 200, 2, 0): (800, "Delinquent", 1),
    (1000, None, 0, 1): (1000, "Delinquent", 1),
    (1000, "999.99", 0, 1): (Decimal("0.01"), "Delinquent", 1),
    (1000, 1000, 2, 1): (0, "Closed", 0),
    (1000, 1200, 0, 0): (0, "Closed", 0),
    (1000, -50, 0, 0): (1050, "Active", 0),
    (0, 0, 0, 1): (0, "Active", 0),
    (-10, None, 0, 1): (0, "Active", 0),
    (None, 200, 0, 1): (None, "Approved", 0),
}


def load_facts_and_get_balances(warehouse, match_null_amounts=False, **records):
    feeds = make_feeds(warehouse.spark, **records)
    loads.load_loans(warehouse, feeds)
    loads.load_payments(warehouse, feeds, match_null_amounts=match_null_amounts)
    return collect_rows(loads.refresh_statuses(warehouse), *BALANCE_COLUMNS)


def test_derives_loan_balance_status_and_default_flag(spark):
    originations = []
    disbursements = []
    repayments = []
    for case in STATUS_CASES:
        disbursed, principal, late_count, missed_count = case
        loan_id = str(case)
        originations.append(make_origination(loan_id))
        disbursements.append(make_disbursement(loan_id, disbursed))
        if principal is not None:
            repayments.append(payment(amount=principal, loan_id=loan_id))
        for day, status in enumerate(
            ["Late"] * late_count + ["Missed"] * missed_count, 1
        ):
            repayments.append(payment(f"2024-03-0{day}", None, status, loan_id=loan_id))
    star = make_star(
        spark,
        originations=originations,
        disbursements=disbursements,
        repayments=repayments,
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(star.loans, "loan_id", *BALANCE_COLUMNS[1:])
    }
    assert actual == {str(case): expected for case, expected in STATUS_CASES.items()}


def test_load_calendar_inserts_only_missing_dates(warehouse):
    loads.load_calendar(warehouse, date(2024, 2, 29), date(2024, 2, 29))
    loads.load_calendar(warehouse, date(2024, 2, 28), date(2024, 3, 1))
    with pytest.raises(ValueError):
        loads.load_calendar(warehouse, date(2025, 1, 2), date(2025, 1, 1))
    assert collect_rows(warehouse.dates.read()) == [
        (20240228, date(2024, 2, 28), 2024, 1, 2, "February", 28, "Wednesday", 2),
        (20240229, date(2024, 2, 29), 2024, 1, 2, "February", 29, "Thursday", 1),
        (20240301, date(2024, 3, 1), 2024, 1, 3, "March", 1, "Friday", 2),
    ]


def test_fact_load_requires_date_dimension(spark, warehouse):
    with pytest.raises(ValidationError, match="calendar"):
        loads.load_payments(warehouse, make_feeds(spark, repayments=[payment()]))


def test_date_keys_resolve_against_date_dimension_with_gaps(spark, warehouse):
    for day in (date(2024, 1, 31), date(2024, 2, 29)):
        loads.load_calendar(warehouse, day, day)
    originations = [
        make_origination("clamped", approval_date="2024-01-31", loan_term_months=1),
        make_origination("applied", approval_date=None, application_date="2024-02-29"),
        make_origination(
            "in gap", approval_date="2024-02-01", application_date="2024-01-31"
        ),
        make_origination("hidden", approval_date="2024-01-31"),
        make_origination("hidden", approval_date=None, created_date="2024-02-01"),
    ]
    disbursements = [make_disbursement("clamped", disbursement_date="2024-02-01")]
    loans_df = loads.load_loans(
        warehouse, make_feeds(spark, (), originations, disbursements)
    )
    date_key_columns = [
        "origination_date_key",
        "disbursement_date_key",
        "maturity_date_key",
    ]
    assert collect_rows(loans_df, "loan_id", *date_key_columns, "disbursed_amount") == [
        ("applied", 20240229, None, None, None),
        ("clamped", 20240131, None, 20240229, 1000),
    ]


def test_uses_only_latest_disbursement(spark):
    tranches = [
        make_disbursement(amount=600),
        make_disbursement(amount=400, created_date="2024-02-01"),
    ]
    star = make_star(spark, originations=[make_origination()], disbursements=tranches)
    assert collect_rows(star.loans, "disbursed_amount") == [(400,)]


def test_customer_upsert_overwrites_even_with_older_record(spark, warehouse):
    initial_customers = [
        make_customer(1, email="a@x.example", created_date="2024-06-01"),
        make_customer(2),
    ]
    stored_df = loads.load_customers(warehouse, make_feeds(spark, initial_customers))
    keys = dict(collect_rows(stored_df, "customer_id", "customer_key"))
    loads.load_customers(
        warehouse, make_feeds(spark, [make_customer(1), make_customer(0)])
    )
    loads.load_customers(warehouse, make_feeds(spark))
    inserted, *existing = collect_rows(
        warehouse.customers.read(), "customer_id", "customer_key", "email"
    )
    assert existing == [(1, keys[1], None), (2, keys[2], None)]
    assert inserted[1] > max(keys.values())


@pytest.mark.parametrize(
    "match, status, repeats", [(False, "Delinquent", 1), (True, "Active", 0)]
)
def test_null_amount_payment_is_duplicated_unless_merge_is_null_safe(
    dated_warehouse, match, status, repeats
):
    records = {
        "originations": [make_origination()],
        "disbursements": [make_disbursement()],
        "repayments": [payment(amount=None, status="Late")],
    }
    load_facts_and_get_balances(dated_warehouse, match, **records)
    assert load_facts_and_get_balances(dated_warehouse, match, **records) == [
        (0, 1000, status, repeats)
    ]
    assert grain_violations(dated_warehouse.star()).count() == repeats


@pytest.mark.parametrize("changes_only, rows_written", [(False, 4), (True, 2)])
def test_replaying_delivery_is_idempotent(
    spark, dated_warehouse, changes_only, rows_written
):
    def merge_payments(*records):
        feeds = make_feeds(spark, repayments=records)
        loads.load_payments(
            dated_warehouse, feeds, None, changes_only, match_null_amounts=True
        )
        return collect_rows(
            dated_warehouse.payments.read(), "repayment_key", "payment_status"
        )

    first = merge_payments(
        payment("2023-12-10"), payment("2024-01-10"), payment(amount=None)
    )
    delivery = [
        payment(amount=None, status="Missed"),
        payment("2024-04-10", status="Late"),
    ]
    second = merge_payments(*delivery)
    assert (
        second[:3] == [*first[:2], (first[2][0], "Missed")] and second[3][1] == "Late"
    )
    assert merge_payments(*delivery) == second
    versions = dated_warehouse.payments.versions
    assert (
        spark.read.parquet(versions.path(versions.live()[-1].number)).count()
        == rows_written
    )


def test_surrogate_keys_keep_increasing_after_loads_without_inserts(spark, warehouse):
    for customer_ids in ([1], [2], [1], [], [3]):
        feeds = make_feeds(
            spark, [make_customer(customer_id) for customer_id in customer_ids]
        )
        loads.load_customers(warehouse, feeds, changes_only=True)
    keys = dict(collect_rows(warehouse.customers.read(), "customer_id", "customer_key"))
    assert keys[1] < keys[2] < keys[3]


def test_reloading_loan_resets_status_and_preserves_surrogate_key(
    spark, dated_warehouse
):
    loan_records = {
        "originations": [make_origination()],
        "disbursements": [make_disbursement()],
    }
    load_facts_and_get_balances(
        dated_warehouse,
        **loan_records,
        repayments=[payment(amount=100, status="Missed")],
    )
    original_key = collect_rows(dated_warehouse.loans.read(), "loan_key")

    reloaded_df = loads.load_loans(dated_warehouse, make_feeds(spark, **loan_records))
    assert collect_rows(reloaded_df, *BALANCE_COLUMNS) == [(100, 900, "Approved", 1)]
    stale_df = stale_loans(dated_warehouse.star())
    assert collect_rows(stale_df, "stored_status", "expected_status") == [
        ("Approved", "Delinquent")
    ]

    restated = load_facts_and_get_balances(
        dated_warehouse, repayments=[payment(amount=110, customer_id=9)]
    )
    assert restated == [(210, 790, "Delinquent", 1)]
    assert stale_loans(dated_warehouse.star()).isEmpty()

    undisbursed = load_facts_and_get_balances(
        dated_warehouse, originations=[make_origination()]
    )
    assert undisbursed == [(210, 790, "Approved", 0)]
    assert collect_rows(dated_warehouse.loans.read(), "loan_key") == original_key
