import pytest

from lendmart.model import ID, LOAN_ID, Field
from lendmart.sources.tables import DELETED
from lendmart.warehouse import loads
from tests.support import make_feeds, make_origination, collect_rows
from tests.test_payment_merges import get_shuffle_partitionings


def test_lookup_followed_by_join_shuffles_loans_once(
    spark, dated_warehouse, as_if_large
):
    for channel, loan_ids in (("Branch", "ABC"), ("Online", "BC")):
        feeds = make_feeds(
            spark,
            originations=[
                make_origination(loan_id, channel=channel) for loan_id in loan_ids
            ],
        )
        loads.load_loans(dated_warehouse, feeds, changes_only=True)
    totals_df = spark.sql(
        "SELECT * FROM VALUES ('A', 1), ('B', 2) AS totals(loan_id, paid)"
    )
    joined_df = dated_warehouse.loans.lookup(totals_df.select("loan_id")).join(
        totals_df, "loan_id", "left"
    )
    # Expect one shuffle each for the loans, the lookup keys and the totals.
    assert len(get_shuffle_partitionings(joined_df)) == 3
    assert collect_rows(joined_df, "channel", "paid") == [("Branch", 1), ("Online", 2)]


@pytest.mark.parametrize(
    "ids, amounts", [("'A', 'B'", [4]), ("'A', 'B', NULL", [4, 6])]
)
def test_partitioned_lookup_is_null_safe_and_excludes_deleted_rows(
    spark, warehouse, ids, amounts
):
    table = warehouse.derived("amounts", (LOAN_ID, Field("amount", ID)), ["loan_id"])
    for values_sql in (
        "('A', 1, false), ('B', 2, false), (NULL, 3, false)",
        "('A', 4, false), ('B', 5, true), (NULL, 6, false)",
    ):
        table.upsert(
            spark.sql(
                f"SELECT * FROM VALUES {values_sql} AS own(loan_id, amount, {DELETED})"
            )
        )
    result_df = table.lookup(spark.sql(f"SELECT explode(array({ids})) AS loan_id"))
    assert collect_rows(result_df, "amount") == [(amount,) for amount in amounts]
