"""Registry of the queries and reports that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendmart.analytics import amortization, estimates, forecasts
from lendmart.analytics import queries as analytics
from lendmart.analytics.default_risk import score_newer_loans
from lendmart.analytics.linked_customers import linked_groups
from lendmart.analytics.loan_yield import realized_yield
from lendmart.analytics.segments import segment_borrowers
from lendmart.analytics.unusual_payments import payments_to_review
from lendmart.monitoring import queries as monitoring
from lendmart.plans import queries as plans
from lendmart.quality import queries as quality
from lendmart.reports import borrowers, history, portfolio, trends
from lendmart.reports import queries as reports
from lendmart.staging import queries as staging
from lendmart.warehouse import queries as warehouse

# Queries that take a SparkSession and a landing area path.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (staging, warehouse, plans, monitoring, quality, reports, analytics)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(member).return_annotation is DataFrame
}

# Reports that take a star schema and remain correct on any filtered slice of it.
SLICEABLE_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "portfolio_totals": portfolio.totals,
    "loan_breakdown": portfolio.breakdown,
    "loans_by_customer": portfolio.customer_breakdown,
    "default_summary": portfolio.default_summary,
    "segment_ranking": portfolio.segment_ranking,
    "maturity_ladder": portfolio.maturity_ladder,
    "default_trend": trends.default_trend,
    "monthly_originations": trends.monthly_originations,
    "monthly_repayments": trends.monthly_repayments,
    "calendar_rollup": trends.calendar_rollup,
    "top_borrowers_by_state": borrowers.top_borrowers,
    "exposure_concentration": borrowers.concentration,
}

# All reports that take a star schema. Those added here require each loan's full payment history.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    **SLICEABLE_REPORTS,
    "sliced_portfolio": portfolio.by_state_and_quarter,
    "loan_register": portfolio.loan_register,
    "payment_recency_aging": portfolio.recency_aging,
    "monthly_cash_flow": trends.cash_flow,
    "loan_balance_history": history.balance_history,
    "late_payment_streaks": history.late_streaks,
    "month_end_loan_snapshot": history.month_end_snapshot,
    "default_rate_over_time": history.default_rate_over_time,
    "status_roll_rates": history.roll_rates,
    "vintage_default_curves": history.vintage_curves,
    "loans_to_delinquent_borrowers": history.lending_to_delinquents,
    "approx_payment_percentiles": estimates.payment_percentiles,
    "amortization_arrears": amortization.arrears,
    "realized_loan_yield": realized_yield,
    "linked_customer_groups": linked_groups,
    "status_projection": forecasts.project_statuses,
    "collections_forecast": forecasts.collections_trend,
    "default_risk_model": score_newer_loans,
    "borrower_segments": segment_borrowers,
    "unusual_payments": payments_to_review,
}
