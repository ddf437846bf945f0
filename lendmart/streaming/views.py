"""Materialized views maintained incrementally by the streaming jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import key_to_date
from lendmart.functions.status import (
    PaymentTotals,
    has_delinquent_history,
    is_late,
    is_missed,
)
from lendmart.model import CUSTOMER_ID, DAY, ID, INT, LOAN_ID, MONEY, Field
from lendmart.plans.balances import current_balance_columns
from lendmart.sources.tables import DELETED
from lendmart.warehouse.incremental import PaymentAggregateView, PaymentView
from lendmart.warehouse.store import Warehouse

_WATCHLIST_FIELDS = (
    LOAN_ID,
    CUSTOMER_ID,
    Field("outstanding_principal", MONEY),
    Field("late_count", ID),
    Field("missed_count", ID),
    Field("triggered_on", DAY),
    Field("last_slip_on", DAY),
)


class DailyCollections(PaymentView):
    """Payment counts and amounts by payment date. Corrections update the original date's totals."""

    def __init__(self, warehouse: Warehouse):
        group_by = {Field("payment_date", DAY): key_to_date("payment_date_key")}
        self._sums = PaymentAggregateView(warehouse, "daily_collections", group_by)

    def update(self, changes: DataFrame, tag: str) -> DataFrame:
        return self._sums.update(changes, tag)

    def read(self) -> DataFrame:
        column_mapping = {"paid": "repaid_amount", "principal": "principal_amount"}
        return self._sums.read().withColumnsRenamed(column_mapping)


class Watchlist(PaymentView):
    """Delinquent loans, with the dates of first delinquency and of the last late or missed payment.

    A correction can reverse any late or missed payment and shift those dates. Such payments are
    therefore aggregated by loan and date, while a loan's other payments share one additional row.
    """

    def __init__(self, warehouse: Warehouse):
        overdue_date_key = F.when(is_late() | is_missed(), F.col("payment_date_key"))
        group_by = {LOAN_ID: F.col("loan_id"), Field("slip_key", INT): overdue_date_key}
        self._sums = PaymentAggregateView(warehouse, "loan_slips", group_by)
        self._loans = warehouse.loans
        self._table = warehouse.derived("watchlist", _WATCHLIST_FIELDS, ["loan_id"])

    def update(self, changes: DataFrame, tag: str) -> DataFrame:
        return self._review(self._sums.update(changes, tag), tag)

    def follow_loans(self, loans: DataFrame, tag: str) -> None:
        self._review(self._sums.of(loans.select("loan_id")), tag)

    def read(self) -> DataFrame:
        return self._table.read()

    def _review(self, totals: DataFrame, tag: str) -> DataFrame:
        window = Window.partitionBy("loan_id").orderBy("slip_key")
        is_delinquent = has_delinquent_history(
            F.sum("late_count").over(window), F.sum("missed_count").over(window)
        )
        overdue_date = F.when(
            F.col("late_count") + F.col("missed_count") > 0, key_to_date("slip_key")
        )
        payment_histories = (
            totals.withColumn("has_slipped", is_delinquent)
            .groupBy("loan_id")
            .agg(
                *(F.sum(name).alias(name) for name in PaymentTotals.NAMES),
                F.min(F.when(F.col("has_slipped"), overdue_date)).alias("triggered_on"),
                F.max(overdue_date).alias("last_slip_on"),
            )
        )
        loans = self._loans.lookup(totals.select("loan_id")).join(
            payment_histories, "loan_id", "right"
        )
        entries = loans.withColumns(current_balance_columns()).select(
            *self._table.schema.names, (F.col("default_flag") == 0).alias(DELETED)
        )
        return self._table.upsert(entries, tag)
