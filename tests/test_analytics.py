"""Test non-SQL analytics against brute-force references, exact results and held-out accuracy."""

import math
from bisect import bisect_left, bisect_right
from calendar import monthrange
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest

from lendmart.analytics import amortization, queries
from lendmart.analytics.default_risk import score_newer_loans
from lendmart.analytics.estimates import payment_percentiles
from lendmart.analytics.loan_yield import realized_yield
from lendmart.analytics.segments import segment_borrowers
from lendmart.analytics.unusual_payments import payments_to_review, score_payments
from lendmart.model import FACT_LOAN
from lendmart.plain_sql import load_statement
from lendmart.plans.star import build_current_star, build_loaded_star
from lendmart.quality.queries import approx_feed_profile
from tests.support import (
    assert_matches_sql,
    make_disbursement,
    make_origination,
    payment,
    collect_rows,
    run_sql,
    make_star,
)


def is_near(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2)


def approx_or_none(value):
    return None if value is None else pytest.approx(value, rel=1e-12)


def run_reference_query(landing, name):
    return run_sql(landing, load_statement(name)).to_pylist()


def round_to_cents(amount: Fraction) -> Fraction:
    return Fraction(math.floor(amount * 100 + Fraction(1, 2)), 100)


def amortization_schedule(amount, annual_rate, term, start, as_of):
    """Return the instalment, number of instalments due and balance, using exact fractions."""
    balance = Fraction(amount)
    rate = Fraction(annual_rate) / 12
    # Cap the exponent: beyond 50,000 months the discount is far below a cent, and the exact
    # fraction is too large to compute.
    discount = (1 + rate) ** -min(term, 50_000)
    instalment = round_to_cents(
        balance * rate / (1 - discount) if rate else balance / term
    )
    num_due = 0
    while num_due < term:
        year, month = divmod(start.year * 12 + start.month + num_due, 12)
        if (
            date(year, month + 1, min(start.day, monthrange(year, month + 1)[1]))
            > as_of
        ):
            break
        num_due += 1
        balance = (
            0
            if num_due == term
            else max(0, balance + round_to_cents(balance * rate) - instalment)
        )
    return instalment, num_due, balance


def solve_yield_by_bisection(amount, start, cash_flows):
    if not cash_flows or any(value < 0 or day <= start for day, value in cash_flows):
        return None

    def net_present_value(factor):
        present_value = sum(
            float(value) / factor ** ((day - start).days / 365)
            for day, value in cash_flows
        )
        return present_value - float(amount)

    low, high = 0.1, 10.0
    if net_present_value(low) < 0 or net_present_value(high) > 0:
        return None
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (middle, high) if net_present_value(middle) > 0 else (low, middle)
    return low


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_approx_active_payers_is_within_tolerance(spark, landings):
    for landing in landings:
        exact = sorted(
            tuple(row.values())
            for row in run_reference_query(landing, "exact_active_payers")
        )
        estimates = collect_rows(queries.approx_active_payers(spark, landing))
        for actual, expected in zip(estimates, exact, strict=True):
            assert actual[0] == expected[0] and all(
                map(is_near, actual[1:], expected[1:])
            )


def test_feed_profile_has_exact_counts_and_approx_distinct_counts(spark, landings):
    for landing in landings:
        rows = [
            tuple(row.values())
            for row in run_reference_query(landing, "exact_feed_profile")
        ]
        exact = {row[:2]: row[2:] for row in rows}
        profile = collect_rows(approx_feed_profile(spark, landing))
        assert len(profile) == 45
        for row in profile:
            *counts, distinct_count = exact.get(row[:2], (0, 0, 0, 0))
            assert list(row[2:5]) == counts
            assert is_near(row[5], distinct_count) if distinct_count else row[5] == 0


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, landings):
    for landing in landings:
        groups = run_reference_query(landing, "payment_sizes")
        amounts_by_group = {
            (group["loan_type"], group["payment_year"]): group["amounts"]
            for group in groups
        }
        actual = collect_rows(queries.approx_payment_percentiles(spark, landing))
        assert len(actual) == len(amounts_by_group)
        for loan_type, year, count, *estimates in actual:
            amounts = amounts_by_group[loan_type, year]
            assert count == len(amounts)
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                assert estimate in amounts
                assert bisect_left(amounts, estimate) <= (quantile + 0.005) * count + 1
                assert bisect_right(amounts, estimate) >= (quantile - 0.005) * count - 1


def test_median_preserves_seventeen_digit_precision(spark):
    amounts = ["1.00", "987654321098765.43", "999999999999999.99"]
    payments = [payment(amount=amount) for amount in amounts]
    star = make_star(spark, originations=[make_origination()], repayments=payments)
    assert str(payment_percentiles(star).first().p50_amount) == amounts[1]


def test_arrears_match_exact_amortization_schedule(spark, landings):
    for landing in landings:
        expected = []
        for loan in run_reference_query(landing, "dated_loans"):
            amount = loan["disbursed_amount"]
            start = loan["disbursed_on"]
            rate = loan["interest_rate"]
            term = loan["loan_term_months"]
            if (
                None in (amount, start, rate, term)
                or amount <= 0
                or term < 1
                or not 0 <= rate <= 1
            ):
                continue
            outstanding = Fraction(loan["outstanding_principal"])
            schedule = amortization_schedule(
                amount, rate, term, start, date(2025, 12, 31)
            )
            expected.append(
                (
                    loan["loan_id"],
                    *schedule,
                    outstanding,
                    max(0, outstanding - schedule[-1]),
                )
            )
        assert collect_rows(queries.amortization_arrears(spark, landing)) == sorted(
            expected
        )


def test_schedules_round_half_up_and_clamp_due_dates(spark):
    start = date(2024, 1, 31)
    as_of = date(2024, 4, 29)
    large_amounts = ["12345678901.23", "8765432109876543.21"]
    amounts = ["0.01", "1", "101", "401", "1203", "999999.99", *large_amounts]
    rates = ["0", "0.0001", "0.06", "1"]
    terms = [1, 2, 3, 999]
    cases = {str(case): case for case in product(amounts, rates, terms)}
    originations, disbursements = [], []
    for loan_id, (amount, rate, term) in cases.items():
        originations.append(
            make_origination(loan_id, interest_rate=rate, loan_term_months=term)
        )
        disbursements.append(
            make_disbursement(loan_id, amount, disbursement_date=start)
        )
    star = make_star(spark, originations=originations, disbursements=disbursements)
    actual = {
        row[0]: row[1:4] for row in collect_rows(amortization.arrears(star, as_of))
    }
    assert actual == {
        loan_id: amortization_schedule(*case, start, as_of)
        for loan_id, case in cases.items()
    }


def test_yields_match_bisection(spark, landings):
    for landing in landings:
        cash_flows_by_loan = defaultdict(list)
        for row in run_reference_query(landing, "daily_payments"):
            if row["day_paid"]:
                cash_flows_by_loan[row["loan_id"]].append(
                    (row["payment_date"], row["day_paid"])
                )
        expected = {}
        for loan in run_reference_query(landing, "dated_loans"):
            amount = loan["disbursed_amount"]
            start = loan["disbursed_on"]
            cash_flows = cash_flows_by_loan[loan["loan_id"]]
            if loan["status"] == "Closed" and start and (amount or 0) > 0:
                factor = approx_or_none(
                    solve_yield_by_bisection(amount, start, cash_flows)
                )
                expected[loan["loan_id"]] = (len(cash_flows), factor)
        actual = collect_rows(queries.realized_loan_yield(spark, landing))
        assert {row[0]: row[1:] for row in actual} == expected


def test_yield_is_null_only_outside_plausible_range(spark):
    factors = {99: None, 100: 0.1, 1000: 1.0, 1100: 1.1, 10_000: 10.0, 10_001: None}
    star = make_star(
        spark,
        originations=[make_origination(str(repaid)) for repaid in factors],
        disbursements=[make_disbursement(str(repaid), 1000) for repaid in factors],
        repayments=[
            payment("2025-01-10", repaid, loan_id=str(repaid), principal_component=1000)
            for repaid in factors
        ],
    )
    actual = {
        int(loan_id): factor
        for loan_id, _, factor in collect_rows(realized_yield(star))
    }
    assert actual == {
        repaid: approx_or_none(factor) for repaid, factor in factors.items()
    }


def test_risk_model_beats_interest_rate_baseline_on_held_out_loans(
    spark, sample_landing
):
    star = build_current_star(spark, sample_landing)
    scored_df = queries.default_risk_model(spark, sample_landing)
    loans = scored_df.join(
        star.loans.select("loan_id", "interest_rate"), "loan_id"
    ).toPandas()
    holdout_df = star.loans.where(
        "disbursed_amount IS NOT NULL AND origination_date_key >= 20240101"
    )
    assert len(loans) == holdout_df.count()
    baseline_auc = area_under_curve(
        loans.interest_rate.astype(float).fillna(0), loans.default_flag
    )
    assert (
        area_under_curve(loans.default_probability, loans.default_flag) > baseline_auc
    )

    flip_expr = "IF(origination_date_key >= 20240101, 1 - default_flag, default_flag) AS default_flag"
    relabeled_df = star.loans.selectExpr("* EXCEPT (default_flag)", flip_expr)
    rescored_df = score_newer_loans(
        star.replacing({FACT_LOAN: relabeled_df}), date(2024, 1, 1)
    )
    columns = ("loan_id", "default_probability")
    assert collect_rows(rescored_df, *columns) == collect_rows(scored_df, *columns)


def test_risk_model_scores_every_held_out_loan(spark, awkward_landing, empty_landing):
    holdout_loans = [
        loan
        for loan in run_reference_query(awkward_landing, "dated_loans")
        if loan["disbursed_amount"] is not None and loan["originated_on"].year >= 2024
    ]
    scored = queries.default_risk_model(spark, awkward_landing).collect()
    assert len(scored) == len(holdout_loans) and all(
        0 <= row.default_probability <= 1 for row in scored
    )
    assert queries.default_risk_model(spark, empty_landing).isEmpty()
    holdout_only_star = make_star(
        spark, originations=[make_origination()], disbursements=[make_disbursement()]
    )
    assert collect_rows(score_newer_loans(holdout_only_star, date(2024, 1, 1))) == [
        ("L1", 0.5, 0)
    ]


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_landing):
    borrowers = queries.borrower_segments(spark, sample_landing).toPandas()
    features = np.column_stack(
        [
            np.log(borrowers.loan_count),
            np.log1p(borrowers.disbursed_amount.astype(float)),
            borrowers.open_share,
            borrowers.default_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(borrowers.segment) == set(range(5))
    centroids = np.array(
        [features[borrowers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == borrowers.segment).mean() >= 0.95
    assert ((features - centroids[borrowers.segment]) ** 2).sum() <= (
        features**2
    ).sum() / 2


def test_borrower_features_match_reference_sql(spark, landings):
    for landing in landings:
        features_df = queries.borrower_segments(spark, landing).drop("segment")
        assert_matches_sql(features_df, landing, load_statement("borrower_traits"))


@pytest.mark.parametrize("amounts", [[500, 500, 500], [500, 500, 900]])
def test_identical_borrowers_share_a_segment(spark, amounts):
    star = make_star(
        spark,
        originations=[make_origination(str(i), customer_id=i) for i in range(3)],
        disbursements=[
            make_disbursement(str(i), amount) for i, amount in enumerate(amounts)
        ],
    )
    pairs = set(collect_rows(segment_borrowers(star), "disbursed_amount", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(amounts))


def test_flags_booking_errors_but_not_normal_payment_events(spark):
    def make_monthly_payments(loan_id, **overrides):
        return [
            payment(f"2024-{month:02}-10", loan_id=loan_id, **overrides)
            for month in range(2, 13)
        ]

    cases = {
        "slipped digit": [payment("2024-06-11", 10_000, loan_id="slipped digit")],
        "too early": [payment("2023-12-10", loan_id="too early")],
        "off cycle": [payment("2024-06-25", loan_id="off cycle")],
        "wrong year": [payment("2029-06-10", loan_id="wrong year")],
        "stranger": [payment("2025-01-10", loan_id="stranger", customer_id=9)],
        "paid off": [payment("2025-01-10", 18_900, loan_id="paid off")],
        "paid late": [payment("2025-01-25", 110, "Late", loan_id="paid late")],
        "missed": [payment("2025-01-10", None, "Missed", loan_id="missed")],
    }
    repayments = [
        record
        for loan_id, extra in cases.items()
        for record in make_monthly_payments(loan_id) + extra
    ]
    star = make_star(
        spark,
        originations=[make_origination(loan_id) for loan_id in [*cases, "sponsored"]],
        disbursements=[make_disbursement(loan_id, 20_000) for loan_id in cases],
        repayments=repayments
        + make_monthly_payments("sponsored", customer_id=9)
        + make_monthly_payments("unknown loan"),
    )
    assert collect_rows(
        payments_to_review(star), "loan_id", "main_reason", "payment_amount"
    ) == [
        ("off cycle", "timing", Decimal(100)),
        ("slipped digit", "size", Decimal(10_000)),
        ("stranger", "payer", Decimal(100)),
        ("too early", "timing", Decimal(100)),
        ("wrong year", "timing", Decimal(100)),
    ]


def test_every_payment_is_scored_and_review_rate_is_low(
    spark, landings, sample_landing
):
    for landing in landings:
        scored_df = score_payments(build_loaded_star(spark, landing))
        scores = [score for (score,) in collect_rows(scored_df, "score")]
        assert len(scores) == len(run_sql(landing, load_statement("payment_facts")))
        assert all(0 <= score <= 1 for score in scores)
        if landing == sample_landing:
            assert (
                0
                < queries.unusual_payments(spark, landing).count()
                < 0.03 * len(scores)
            )
