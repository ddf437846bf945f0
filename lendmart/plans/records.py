"""Transform versioned feed records into rows of the customer dimension and both fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import safe_add_months
from lendmart.model import (
    DISBURSEMENTS,
    FACT_LOAN,
    FACT_REPAYMENT,
    MONEY,
    ORIGINATIONS,
    REPAYMENTS,
    FeedSpec,
)
from lendmart.operators.dedup import latest_by_key, drop_null_keys
from lendmart.plans.calendar import Calendar


def get_required_key_columns(feed: FeedSpec) -> list[str]:
    """Return the key columns that must be non-null to load. `payment_amount` is nullable."""
    return [name for name in feed.key if name != "payment_amount"]


def get_latest_records(
    df: DataFrame, feed: FeedSpec, count_as: str | None = None
) -> DataFrame:
    """Return the source columns of the latest record for each business key."""
    valid_records = drop_null_keys(
        df.select(feed.columns), get_required_key_columns(feed)
    )
    return latest_by_key(valid_records, feed.key, feed.version_order, count_as)


def origination_date() -> Column:
    """Return the loan's approval date, falling back to its application date."""
    return F.coalesce("approval_date", "application_date")


def build_loan_facts(
    originations: DataFrame, disbursements: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build one fact row per loan from its latest application and latest disbursement.

    Disbursements are never summed, and an invalid latest record never falls back to an older one.
    """
    latest_disbursements = get_latest_records(disbursements, DISBURSEMENTS).select(
        "loan_id", "disbursement_date", "disbursed_amount"
    )
    applications = get_latest_records(originations, ORIGINATIONS).join(
        latest_disbursements, "loan_id", "left"
    )
    return build_opening_loan_facts(applications, calendar).filter(
        F.col("origination_date_key").isNotNull()
    )


def build_opening_loan_facts(applications: DataFrame, calendar: Calendar) -> DataFrame:
    """Build fact rows with opening balances from applications joined to their disbursements."""
    dates_by_key = {
        "origination_date_key": origination_date(),
        "disbursement_date_key": F.col("disbursement_date"),
        "maturity_date_key": safe_add_months(
            origination_date(), F.col("loan_term_months")
        ),
    }
    opening_values = {
        "approved_amount": F.col("loan_amount"),
        "total_paid_amount": F.lit(0).cast(MONEY),
        "outstanding_principal": F.col("disbursed_amount"),
        "default_flag": F.lit(0),
    }
    with_date_keys = calendar.with_keys(applications, dates_by_key)
    return with_date_keys.withColumns(opening_values).select(FACT_LOAN.business_columns)


def filter_loadable_repayments(repayments: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep records with a loan id, customer id and date in the calendar; add `payment_date_key`."""
    records = drop_null_keys(
        repayments.select(REPAYMENTS.columns), get_required_key_columns(REPAYMENTS)
    )
    return calendar.within(records, "payment_date_key", F.col("payment_date"))


def payment_facts(repayments: DataFrame, calendar: Calendar) -> DataFrame:
    """Build one row per distinct payment, with its latest record's values, id and timestamp."""
    return newest_payments(build_payment_versions(repayments, calendar))


def build_payment_versions(repayments: DataFrame, calendar: Calendar) -> DataFrame:
    """Return all loadable records with the payment fact's columns, without deduplicating."""
    return filter_loadable_repayments(repayments, calendar).drop("payment_date")


def newest_payments(versions: DataFrame) -> DataFrame:
    return latest_by_key(versions, FACT_REPAYMENT.key, REPAYMENTS.version_order)
