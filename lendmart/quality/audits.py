"""Audits of the data that the load rules discard, undercount or double-count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.money import coalesce_zero, total
from lendmart.model import (
    DISBURSEMENTS,
    MONEY_TOTAL,
    ORIGINATIONS,
    PAYMENT_DETAILS,
    REPAYMENTS,
    StarSchema,
)
from lendmart.operators.dedup import rank_versions, drop_null_keys, superseded_rows
from lendmart.operators.joins import lookup_join
from lendmart.operators.rows import union_all
from lendmart.plans.calendar import Calendar
from lendmart.plans.records import filter_loadable_repayments, get_latest_records


def find_superseded_payments(repayments: DataFrame, calendar: Calendar) -> DataFrame:
    """Return superseded payment records, each with the retained record and whether they differ."""
    records = filter_loadable_repayments(repayments, calendar).select(
        REPAYMENTS.columns
    )
    detail_columns = [field.name for field in PAYMENT_DETAILS]
    retained_details = F.struct(*(f"winner.{name}" for name in detail_columns))
    return superseded_rows(records, REPAYMENTS.key, REPAYMENTS.version_order).select(
        "loan_id",
        "customer_id",
        "payment_date",
        "payment_amount",
        "repayment_id",
        "created_date",
        "payment_status",
        F.col("winner.repayment_id").alias("winner_id"),
        F.col("winner.payment_status").alias("winner_status"),
        (F.struct(*detail_columns) != retained_details).alias("values_differ"),
    )


def find_application_amendments(originations: DataFrame) -> DataFrame:
    """Return one row per column that changed between consecutive versions of an application.

    `version_rank` is 1 for the version in the warehouse and increases for older versions.
    """
    feed = ORIGINATIONS
    records = drop_null_keys(originations.select(feed.columns), feed.key)
    ranked = rank_versions(records, feed.key, feed.version_order, "version_rank")
    term_columns = [
        name
        for name in feed.version_order
        if name not in ("created_date", feed.record_id)
    ]
    previous_versions = ranked.select(
        "loan_id",
        (F.col("version_rank") - 1).alias("version_rank"),
        F.struct(*term_columns).alias("old"),
    )

    def diff_column(name: str) -> Column:
        old, new = F.col("old")[name], F.col(name)
        change = F.struct(
            F.lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), change)

    changes = F.inline(F.array_compact(F.array(*map(diff_column, term_columns))))
    return ranked.join(previous_versions, ["loan_id", "version_rank"]).select(
        "loan_id", "version_rank", feed.record_id, "created_date", changes
    )


def find_multi_tranche_loans(loans: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Return loans with multiple distinct disbursements and the amount the loan fact omits."""
    tranche_key = ["loan_id", "disbursement_date", "disbursed_amount"]
    tranches = (
        drop_null_keys(disbursements.select(tranche_key), tranche_key)
        .distinct()
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("release_count"),
            total("disbursed_amount").alias("released_amount"),
            F.min("disbursement_date").alias("first_release"),
            F.max("disbursement_date").alias("last_release"),
        )
        .filter(F.col("release_count") > 1)
    )
    uncounted = (F.col("released_amount") - coalesce_zero("disbursed_amount")).cast(
        MONEY_TOTAL
    )
    loan_amounts = loans.select("loan_id", "approved_amount", "disbursed_amount")
    return tranches.join(loan_amounts, "loan_id").withColumn(
        "uncounted_amount", uncounted
    )


def find_restated_payments(payments: DataFrame) -> DataFrame:
    """Return record ids loaded as multiple payments, and the excess over the latest amount."""
    latest_version = F.max(
        F.struct(
            "created_date",
            "loan_id",
            "customer_id",
            "payment_date_key",
            "payment_amount",
        )
    )
    overstated = F.col("loaded_amount") - coalesce_zero("newest.payment_amount")
    return (
        drop_null_keys(payments, ["repayment_id"])
        .groupBy("repayment_id")
        .agg(
            F.count("*").alias("payment_count"),
            total("payment_amount").alias("loaded_amount"),
            latest_version.alias("newest"),
        )
        .filter(F.col("payment_count") > 1)
        .select(
            "repayment_id",
            "newest.loan_id",
            "payment_count",
            "loaded_amount",
            F.col("newest.payment_amount").alias("latest_amount"),
            overstated.cast(MONEY_TOTAL).alias("overstated_amount"),
        )
    )


def find_third_party_transactions(
    star: StarSchema, disbursements: DataFrame
) -> DataFrame:
    """Summarize disbursements and repayments whose customer is not the loan's borrower."""

    def aggregate_transactions(
        df: DataFrame, transaction_type: str, amount_column: str
    ) -> DataFrame:
        counterparty = F.col("customer_id").alias("other_customer_id")
        return df.groupBy(
            "loan_id", F.lit(transaction_type).alias("movement"), counterparty
        ).agg(
            F.count("*").alias("movement_count"), total(amount_column).alias("amount")
        )

    latest_disbursements = get_latest_records(disbursements, DISBURSEMENTS)
    counterparty_totals = union_all(
        [
            aggregate_transactions(
                latest_disbursements, "disbursement", "disbursed_amount"
            ),
            aggregate_transactions(star.payments, "repayment", "payment_amount"),
        ]
    )
    borrowers = star.loans.select("loan_id", F.col("customer_id").alias("borrower_id"))
    return (
        lookup_join(counterparty_totals, borrowers, ["loan_id"], costly_rows=True)
        .filter(F.col("other_customer_id") != F.col("borrower_id"))
        .select(
            "loan_id",
            "movement",
            "other_customer_id",
            "borrower_id",
            "movement_count",
            "amount",
        )
    )
