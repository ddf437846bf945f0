"""Analytics queries that run directly against a landing area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.analytics import amortization, estimates, forecasts
from lendmart.analytics.default_risk import score_newer_loans
from lendmart.analytics.linked_customers import linked_groups
from lendmart.analytics.loan_yield import realized_yield
from lendmart.analytics.segments import segment_borrowers
from lendmart.analytics.unusual_payments import REVIEW_THRESHOLD, payments_to_review
from lendmart.folders import materialize
from lendmart.model import FACT_REPAYMENT
from lendmart.plans.calendar import CalendarRange
from lendmart.plans.star import build_current_star, build_loaded_star
from lendmart.reports.queries import YEAR_END
from lendmart.sources.landing import read_landed_feeds


def approx_active_payers(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate distinct paying customers per month and over the trailing twelve months."""
    return estimates.estimate_active_payers(
        read_landed_feeds(spark, landing).repayments, CalendarRange(spark)
    )


def approx_payment_percentiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment amounts by loan type and year."""
    return estimates.payment_percentiles(build_loaded_star(spark, landing))


def amortization_arrears(
    spark: SparkSession, landing: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute each funded loan's arrears against its level-payment amortization schedule."""
    return amortization.arrears(build_current_star(spark, landing), as_of)


def realized_loan_yield(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each closed loan's realized annual yield from its dated payments."""
    return realized_yield(build_loaded_star(spark, landing))


def linked_customer_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Group customers linked directly or transitively by shared contacts, with group exposure."""
    return linked_groups(build_current_star(spark, landing))


def status_projection(
    spark: SparkSession, landing: str, as_of: date = YEAR_END
) -> DataFrame:
    """Project active, delinquent and closed loan counts by loan type for the next two years."""
    return forecasts.project_statuses(build_loaded_star(spark, landing), as_of)


def collections_forecast(
    spark: SparkSession, landing: str, through: date = YEAR_END
) -> DataFrame:
    """Forecast each loan type's monthly collections six months ahead using a linear trend."""
    return forecasts.collections_trend(
        build_loaded_star(spark, landing), through=through
    )


def default_risk_model(
    spark: SparkSession, landing: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict default probabilities for newer funded loans, training on those before `cutoff`."""
    return score_newer_loans(build_current_star(spark, landing), cutoff)


def borrower_segments(spark: SparkSession, landing: str) -> DataFrame:
    """Cluster borrowers into five segments by borrowing and repayment behaviour."""
    return segment_borrowers(build_current_star(spark, landing))


def unusual_payments(
    spark: SparkSession, landing: str, min_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return payments to review because their size, timing or payer is anomalous for the loan."""
    star = build_loaded_star(spark, landing)
    # Payments are read twice (profiling and scoring), so materialize them to deduplicate only once.
    payments = materialize(
        star.payments.select(FACT_REPAYMENT.business_columns), "payments"
    )
    return payments_to_review(star.replacing({FACT_REPAYMENT: payments}), min_score)
