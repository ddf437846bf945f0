"""Tests for report options and query plans."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from lendmart.model import STAR_TABLES
from lendmart.reports import history, queries
from tests.support import (
    make_customer,
    make_disbursement,
    make_origination,
    payment,
    collect_rows,
    make_star,
)


@pytest.fixture(scope="module")
def star(spark):
    return make_star(
        spark,
        customers=[make_customer(1, state="North"), make_customer(2, state="South")],
        originations=[
            make_origination("L1"),
            make_origination("pending", status="Pending"),
            make_origination("L2", approval_date="2025-01-05", loan_amount=50),
        ],
        disbursements=[make_disbursement("L1"), make_disbursement("L2", 50)],
        repayments=[
            payment("2024-02-10", 100, "Missed"),
            payment("2025-02-10", 20, customer_id=2),
            payment("2024-05-10", 0, "Missed", loan_id="L2"),
        ],
    )


@pytest.fixture
def plan_of(spark, sample_landing, as_if_large, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(query):
        query(spark, sample_landing).explain()
        return capsys.readouterr().out

    return explain


def test_snapshot_ends_at_requested_month(star):
    snapshot = history.month_end_snapshot(star, through=date(2024, 3, 1)).filter(
        "loan_id = 'L1'"
    )
    assert collect_rows(
        snapshot, "month_end", "months_on_book", "outstanding_principal", "status"
    ) == [
        (date(2024, 1, 31), 0, 1000, "Active"),
        (date(2024, 2, 29), 1, 900, "Delinquent"),
        (date(2024, 3, 31), 2, 900, "Delinquent"),
    ]


def test_loan_disbursed_before_approval_is_excluded_from_own_prior_delinquencies(star):
    actual = collect_rows(history.lending_to_delinquents(star, date(2025, 12, 31)))
    assert actual == [("L2", 1, date(2024, 12, 31), 50, 1, 900)]


def test_key_and_date_filters_are_pushed_down_to_payment_scan(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan_of(queries.monthly_repayments)
    )[1]
    assert (
        "IsNotNull(loan_id)" in pushed_filters
        and "GreaterThanOrEqual(payment_date" in pushed_filters
    )


def test_reports_prune_unused_feeds_and_columns(plan_of):
    assert "disburse" not in plan_of(queries.monthly_originations)
    assert "payment_status" not in plan_of(queries.monthly_cash_flow)


def test_top_borrowers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(queries.top_borrowers_by_state)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.loan_balance_history,
        queries.status_roll_rates,
        queries.loans_to_delinquent_borrowers,
        queries.loans_with_address_at_origination,
    ],
)
def test_row_level_reports_stay_distributed_and_avoid_python_udfs(plan_of, query):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|EvalPython", plan_of(query)
    )


def test_version_history_broadcasts_only_range_boundaries(spark, plan_of):
    with patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy:
        plan = plan_of(queries.customer_version_history)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
    assert plan.count("BroadcastExchange") == broadcast_spy.call_count
    num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(
        call.args[0].count() <= 2 * num_ranges for call in broadcast_spy.call_args_list
    )
