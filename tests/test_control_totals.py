import re

from pyspark.sql import functions as F

from lendmart.model import FACT_REPAYMENT
from lendmart.warehouse.queries import _control_totals
from tests.support import collect_rows


def test_distinct_key_count_does_not_shuffle_sums(spark, warehouse):
    key_col = F.nullif(F.col("id") % 4, F.lit(0)).alias("repayment_key")
    payments_df = spark.range(10).select(key_col, F.col("id").alias("payment_amount"))
    totals_df = _control_totals(
        warehouse.star().replacing({FACT_REPAYMENT: payments_df})
    )
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert set(
        re.findall(r"keys=\[repayment_key#\w+\], functions=\[(.*?)\]", plan)
    ) == {""}
    assert collect_rows(totals_df) == [
        ("dim_customer", 0, 0, None, None),
        ("dim_date", 0, 0, None, None),
        ("fact_loan", 0, 0, 0, 0),
        ("fact_repayment", 10, 3, 45, None),
    ]
