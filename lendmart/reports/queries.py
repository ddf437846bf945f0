"""Report queries computed directly from a landing area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.folders import Folder, ScratchFolder
from lendmart.plans.calendar import CalendarRange
from lendmart.plans.star import build_current_star, build_loaded_star
from lendmart.reports import borrowers, history, restatements, trends
from lendmart.sources.landing import read_landed_feeds
from lendmart.sources.tables import Table

# Default reporting date for these queries. The CLI passes today's date instead.
YEAR_END = date(2025, 12, 31)


def default_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Return the current default rate by origination month."""
    return trends.default_trend(build_current_star(spark, landing))


def monthly_originations(spark: SparkSession, landing: str) -> DataFrame:
    """Return the loan count and approved amount by origination month."""
    return trends.monthly_originations(build_loaded_star(spark, landing))


def monthly_repayments(spark: SparkSession, landing: str) -> DataFrame:
    """Return monthly repayments, split into principal, interest and late fees."""
    return trends.monthly_repayments(build_loaded_star(spark, landing))


def calendar_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Return counts and amounts at every calendar level for each role of the date dimension."""
    return trends.calendar_rollup(build_loaded_star(spark, landing))


def monthly_cash_flow(spark: SparkSession, landing: str) -> DataFrame:
    """Return monthly disbursements and repayments, with running and year-to-date totals."""
    return trends.cash_flow(build_loaded_star(spark, landing))


def month_close_restatements(spark: SparkSession, landing: str) -> DataFrame:
    """Return each month's approved, disbursed and repaid totals as of month close and today."""
    return restatements.month_close_restatements(
        read_landed_feeds(spark, landing), CalendarRange(spark)
    )


def application_funnel(spark: SparkSession, landing: str) -> DataFrame:
    """Return applications, approvals and fundings by month and channel, with median wait times."""
    return trends.application_funnel(read_landed_feeds(spark, landing))


def loan_balance_history(spark: SparkSession, landing: str) -> DataFrame:
    """Return each funded loan's balance and status at the end of every payment day."""
    return history.balance_history(build_loaded_star(spark, landing))


def late_payment_streaks(spark: SparkSession, landing: str) -> DataFrame:
    """Return each loan's streaks of two or more payment days with a late or missed payment."""
    return history.late_streaks(build_loaded_star(spark, landing))


def month_end_loan_snapshot(
    spark: SparkSession,
    landing: str,
    through: date = YEAR_END,
    output: str | None = None,
) -> DataFrame:
    """Write and return every funded loan's balance and status at each month end."""
    snapshot = history.month_end_snapshot(build_loaded_star(spark, landing), through)
    folder = Folder(spark, output) if output else ScratchFolder(spark, "snapshot")
    return Table(folder, snapshot.schema).replace(snapshot)


def default_rate_over_time(
    spark: SparkSession, landing: str, through: date = YEAR_END
) -> DataFrame:
    """Return the default rate of the open portfolio at each month end."""
    return history.default_rate_over_time(build_loaded_star(spark, landing), through)


def status_roll_rates(
    spark: SparkSession, landing: str, through: date = YEAR_END
) -> DataFrame:
    """Return month-over-month status transition rates by loan type."""
    return history.roll_rates(build_loaded_star(spark, landing), through)


def vintage_default_curves(
    spark: SparkSession, landing: str, through: date = YEAR_END
) -> DataFrame:
    """Return the cumulative default rate by disbursement quarter and months on book."""
    return history.vintage_curves(build_loaded_star(spark, landing), through)


def loans_to_delinquent_borrowers(
    spark: SparkSession, landing: str, through: date = YEAR_END
) -> DataFrame:
    """Return funded loans granted to customers who were already delinquent on another loan."""
    return history.lending_to_delinquents(build_loaded_star(spark, landing), through)


def top_borrowers_by_state(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top ten customers by outstanding balance in each state."""
    return borrowers.top_borrowers(build_current_star(spark, landing))


def exposure_concentration(spark: SparkSession, landing: str) -> DataFrame:
    """Rank all borrowers by outstanding balance, with their cumulative share of the portfolio."""
    return borrowers.concentration(build_current_star(spark, landing))


def customer_version_history(spark: SparkSession, landing: str) -> DataFrame:
    """Return the validity periods of customer attributes, which the dimension overwrites."""
    return borrowers.build_version_history(read_landed_feeds(spark, landing).customers)


def loans_with_address_at_origination(spark: SparkSession, landing: str) -> DataFrame:
    """Return each loan with its borrower's location at origination and current location."""
    customer_records = read_landed_feeds(spark, landing).customers
    return borrowers.addresses_at_origination(
        build_loaded_star(spark, landing), customer_records
    )
