import pytest
from pyspark.sql import DataFrame

from lendmart.model import FACT_REPAYMENT
from lendmart.operators.constraints import duplicate_keys
from lendmart.quality.star_checks import grain_violations
from tests.support import collect_rows, make_star


@pytest.mark.parametrize("digest_bits, most_grouped", [(40, 10), (1, 1003)])
def test_grain_check_groups_only_candidate_duplicates(
    spark, monkeypatch, digest_bits, most_grouped
):
    payments_df = spark.range(1003).selectExpr(
        "'L1' AS loan_id",
        "id % 1000 AS customer_id",
        "20240210 AS payment_date_key",
        "CAST(nullif(id % 2, 0) AS DECIMAL(18, 2)) AS payment_amount",
    )
    captured_inputs = {}

    def spy_duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        captured_inputs[keys] = df
        return duplicate_keys(df, keys)

    monkeypatch.setattr("lendmart.operators.key_filter.DIGEST_BITS", digest_bits)
    monkeypatch.setattr(
        "lendmart.quality.star_checks.duplicate_keys", spy_duplicate_keys
    )
    violations_df = grain_violations(
        make_star(spark).replacing({FACT_REPAYMENT: payments_df})
    )
    expected = [(0, None, 2), (1, 1, 2), (2, None, 2)]
    assert (
        collect_rows(violations_df, "customer_id", "payment_amount", "row_count")
        == expected
    )
    assert captured_inputs[FACT_REPAYMENT.key].count() <= most_grouped
