"""Test reports on three loans against hand-calculated expected values.

| Loan | Disbursed     | Payments                          | Month-end status: Jan, Feb, Mar |
| A    | 1,000, 11 Jan | Missed in February, 200 on 10 Mar | Active, Delinquent, Delinquent  |
| B    | 500, 11 Jan   | 500 on 10 Mar                     | Active, Active, Closed          |
| C    | 200, 1 Mar    | none                              | -, -, Active                    |
"""

from datetime import date

import pytest

from lendmart.analytics.forecasts import project_statuses
from lendmart.model import ORIGINATIONS
from lendmart.plans.calendar import CalendarRange
from lendmart.quality.audits import find_application_amendments
from lendmart.reports import history, trends
from lendmart.reports.restatements import month_close_restatements
from tests.support import (
    make_customer,
    make_disbursement,
    make_feeds,
    make_dataframe,
    make_origination,
    payment,
    collect_rows,
    make_star,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
QUARTER_END = date(2024, 3, 31)


@pytest.fixture(scope="module")
def star(spark):
    loan_terms = {"loan_type": "Auto", "loan_term_months": 12}
    return make_star(
        spark,
        customers=[make_customer(last_name="Ames")],
        originations=[
            make_origination("A", interest_rate="0.1", **loan_terms),
            make_origination("B", interest_rate="0.3", **loan_terms),
            make_origination(
                "C", interest_rate="0.2", approval_date="2024-02-15", **loan_terms
            ),
        ],
        disbursements=[
            make_disbursement("A", 1000),
            make_disbursement("B", 500),
            make_disbursement("C", 200, disbursement_date=MARCH),
        ],
        repayments=[
            payment("2024-02-10", 0, "Missed", loan_id="A"),
            payment("2024-03-10", 200, loan_id="A"),
            payment("2024-03-10", 500, loan_id="B"),
        ],
    )


def test_roll_rates(star):
    assert collect_rows(history.roll_rates(star, QUARTER_END)) == [
        ("Auto", "Active", "Active", 1, 500, 1 / 3),
        ("Auto", "Active", "Closed", 1, 500, 1 / 3),
        ("Auto", "Active", "Delinquent", 1, 1000, 1 / 3),
        ("Auto", "Delinquent", "Delinquent", 1, 1000, 1),
    ]


def test_vintage_curves(star):
    assert collect_rows(history.vintage_curves(star, QUARTER_END)) == [
        (JANUARY, 0, 3, 0, 0),
        (JANUARY, 1, 2, 1, 0.5),
        (JANUARY, 2, 2, 1, 0.5),
    ]


def test_status_projection(star):
    rows = collect_rows(project_statuses(star, QUARTER_END, months_ahead=2))
    assert [row[2] for row in rows] == ["Active", "Closed", "Delinquent"] * 2
    assert [row[3] for row in rows] == pytest.approx(
        [1 / 3, 4 / 3, 4 / 3, 1 / 9, 13 / 9, 13 / 9]
    )


def test_cash_flow(star):
    assert [row[:6] for row in collect_rows(trends.cash_flow(star))] == [
        (JANUARY, 1500, 0, -1500, -1500, 0),
        (FEBRUARY, 0, 0, 0, -1500, 0),
        (MARCH, 200, 700, 500, -1000, 700),
    ]


def test_amendments(spark):
    records = [
        make_origination(status="Pending", created_date="2024-01-01"),
        make_origination(created_date="2024-01-02"),
        make_origination(created_date="2024-01-03"),
        make_origination(loan_amount=900, channel="Agent", created_date="2024-01-04"),
    ]
    amendments_df = find_application_amendments(
        make_dataframe(spark, ORIGINATIONS, records)
    )
    assert collect_rows(
        amendments_df, "version_rank", "column_name", "old_value", "new_value"
    ) == [
        (1, "channel", None, "Agent"),
        (1, "loan_amount", "1000.00", "900.00"),
        (3, "status", "Pending", "Approved"),
    ]


def test_restatements(spark):
    """After January's close, an approval date is amended to February and a January payment arrives late."""
    on_time = {"received_on": "2024-01-31"}
    late = {"received_on": "2024-02-01"}
    amended = make_origination(
        approval_date=FEBRUARY, loan_amount=900, created_date="2024-02-01", **late
    )
    payments = [payment("2024-01-20", 10, **on_time), payment("2024-01-21", 5, **late)]
    feeds = make_feeds(
        spark,
        (),
        [make_origination(**on_time), amended],
        [make_disbursement(**late)],
        payments,
    )
    assert collect_rows(month_close_restatements(feeds, CalendarRange(spark))) == [
        ("approved", JANUARY, 1, 1000, 0, 0, -1000),
        ("approved", FEBRUARY, 1, 900, 1, 900, 0),
        ("disbursed", JANUARY, 0, 0, 1, 1000, 1000),
        ("repaid", JANUARY, 1, 10, 2, 15, 5),
    ]
