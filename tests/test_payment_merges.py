import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.model import FACT_REPAYMENT, REPAYMENTS
from lendmart.operators.key_filter import MAY_MATCH, with_possible_match
from lendmart.operators.shards import (
    SHARD,
    repartition_by_shard,
    collect_partition_stats,
)
from lendmart.warehouse import loads
from lendmart.warehouse.incremental import upsert_payments
from tests.support import (
    assert_surrogate_keys,
    make_feeds,
    make_dataframe,
    payment,
    collect_rows,
)

PARTITION_DATES = [date(2024, 1, 1) + timedelta(days) for days in range(90)]


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle exchange in the physical plan."""
    return re.findall(
        r"- Exchange (.*)", df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture
def written(dated_warehouse, monkeypatch) -> list[list[str]]:
    """Record the shuffles of each write to the payments table, forcing many small shards."""
    monkeypatch.setattr("lendmart.operators.shards.MOST_ROWS", 25)
    shuffles_per_write = []
    original_commit = dated_warehouse.payments._commit

    def spy_commit(df, *args):
        shuffles_per_write.append(get_shuffle_partitionings(df))
        return original_commit(df, *args)

    monkeypatch.setattr(dated_warehouse.payments, "_commit", spy_commit)
    return shuffles_per_write


@pytest.mark.parametrize("words, most_passing", [(1, 1001), (1 << 20, 101)])
def test_key_filter_has_no_false_negatives(spark, monkeypatch, words, most_passing):
    monkeypatch.setattr("lendmart.operators.key_filter.WORDS", words)
    probe_df = spark.range(1001).select(F.nullif("id", F.lit(1000)).alias("key"))
    build_df = probe_df.filter("key < 100 OR key IS NULL").select(
        F.col("key").cast("int")
    )
    candidates = collect_rows(
        with_possible_match(probe_df, build_df, ["key"]).filter(MAY_MATCH), "key"
    )
    assert (
        set(collect_rows(build_df)) <= set(candidates)
        and len(candidates) <= most_passing
    )


def test_delivery_merge_prunes_stored_payments_to_candidate_matches(
    spark, dated_warehouse, as_if_large
):
    loads.load_payments(
        dated_warehouse, make_feeds(spark, repayments=map(payment, PARTITION_DATES))
    )
    records_df = make_dataframe(spark, REPAYMENTS, map(payment, PARTITION_DATES[::40]))
    delivery = loads.prepare_incoming_payments(dated_warehouse, records_df)
    stored_df, _ = dated_warehouse.payments._delivery_sides(delivery)
    assert stored_df.count() == 3 and not any(
        "loan_id" in keys for keys in get_shuffle_partitionings(stored_df)
    )


def test_batch_merge_shuffles_each_side_once(
    spark, dated_warehouse, as_if_large, written
):
    corrections = [
        payment(day, status="Late", created_date="2024-06-01")
        for day in PARTITION_DATES[30:]
    ]
    for i, batch in enumerate(
        [map(payment, PARTITION_DATES[:60]), corrections, map(payment, PARTITION_DATES)]
    ):
        upsert_payments(
            dated_warehouse, make_dataframe(spark, REPAYMENTS, batch), f"batch-{i}"
        )
    statuses = collect_rows(
        dated_warehouse.payments.read(), "payment_date_key", "payment_status"
    )
    assert [status for _, status in statuses] == ["OnTime"] * 30 + ["Late"] * 60
    # The third shuffle builds the key filter.
    assert list(map(len, written)) == [1, 3, 3]


def test_replay_is_idempotent_when_key_filter_is_saturated(
    spark, dated_warehouse, monkeypatch
):
    monkeypatch.setattr("lendmart.operators.key_filter.WORDS", 1)

    def load_delivery(days):
        feeds = make_feeds(spark, repayments=[payment(day, None) for day in days])
        loads.load_payments(
            dated_warehouse, feeds, changes_only=True, match_null_amounts=True
        )
        return collect_rows(dated_warehouse.payments.read())

    first = load_delivery(PARTITION_DATES[:60])
    second = load_delivery(PARTITION_DATES[::3])
    assert (
        len(second) == 70
        and set(first) < set(second)
        and load_delivery(PARTITION_DATES[::3]) == second
    )


def test_snapshot_merge_shuffles_each_side_once(
    spark, dated_warehouse, as_if_large, written
):
    def load_snapshot(days):
        feeds = make_feeds(
            spark, repayments=[payment(amount=None), *map(payment, days)]
        )
        return loads.load_payments(dated_warehouse, feeds).select(
            FACT_REPAYMENT.columns
        )

    first_df = load_snapshot(PARTITION_DATES[:60])
    second_df = load_snapshot(PARTITION_DATES[30:])
    assert second_df.count() == 92 and set(collect_rows(first_df)) < set(
        collect_rows(second_df)
    )
    assert_surrogate_keys(second_df, "repayment_key")
    assert list(map(len, written)) == [1, 2]


def test_skewed_partition_is_split_into_balanced_shards(spark, monkeypatch):
    monkeypatch.setattr("lendmart.operators.shards.MOST_ROWS", 1000)
    df = spark.range(10_000)
    partition_col = F.least(F.col("id") / 100, F.lit(9)).cast("int")
    stats = collect_partition_stats(df, partition_col, ["id"])
    shard_sizes = collect_rows(
        repartition_by_shard(df, partition_col, ["id"], stats.sizes)
        .groupBy(SHARD)
        .count(),
        "count",
    )
    assert (
        not stats.has_hot_key and len(shard_sizes) == 10 and max(shard_sizes) < (1200,)
    )


def test_hot_key_versions_are_deduplicated_before_merge(
    spark, dated_warehouse, written
):
    versions = [payment(repayment_id=i) for i in range(100)]
    stored_df = loads.load_payments(
        dated_warehouse, make_feeds(spark, repayments=versions)
    )
    assert collect_rows(stored_df, "repayment_id") == [(99,)] and list(
        map(len, written)
    ) == [2]
