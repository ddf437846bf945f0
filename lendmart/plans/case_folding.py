"""Emulate a case-insensitive database collation that ignores ASCII case and trailing spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.status import LATE, MISSED
from lendmart.functions.text import normalize_text
from lendmart.model import Feeds


def normalize_loan_id(df: DataFrame) -> DataFrame:
    """Normalize the case and trailing spaces of `loan_id`, if the column is present."""
    if "loan_id" not in df.columns:
        return df
    return df.withColumn("loan_id", normalize_text(F.col("loan_id")))


def normalize_feed_loan_ids(feeds: Feeds) -> Feeds:
    return Feeds(lambda feed: normalize_loan_id(feeds[feed]))


def normalize_payment_statuses(payments: DataFrame) -> DataFrame:
    """Map variants of Late and Missed to the canonical values that the status rule expects.

    Apply this after deduplication so that ties are broken on the raw status values.
    """
    status = F.col("payment_status")
    mappings = (
        F.when(normalize_text(status) == name.upper(), name) for name in (LATE, MISSED)
    )
    return payments.withColumn("payment_status", F.coalesce(*mappings, status))
