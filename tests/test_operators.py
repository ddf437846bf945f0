import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from lendmart.operators import joins
from lendmart.operators.components import connected_components
from lendmart.operators.dedup import latest_by_key, rank_versions, superseded_rows
from lendmart.operators.merge import insert_missing, newer_rows, update_from, upsert
from lendmart.operators.numbering import (
    assign_surrogate_keys,
    with_row_number,
    with_running_totals,
)
from lendmart.operators.rows import repeat_rows
from lendmart.operators.sketches import find_frequent_values
from lendmart.operators.timelines import as_of, build_validity_periods
from tests.support import collect_rows

VERSIONED_SCHEMA = "key int, version int, note string"
versioned_rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, "", "a", "\N{FULLWIDTH TILDE}", "\U00020bb7"]),
    ),
    max_size=25,
)
property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def nulls_lowest(row):
    return [(value is not None, value) for value in row]


def group_by_key(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_lowest), lambda r: r[0])
    ]


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def fail_first_task_attempt(df):
    """Return the same rows, but fail the first attempt of each task to force a retry."""

    @F.udf("boolean")
    def fail_on_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return True

    return df.filter(fail_on_first_attempt.asNondeterministic()(df.columns[0]))


@property_test_settings
@given(versioned_rows_strategy, st.integers(1, 5))
def test_latest_by_key_keeps_latest_row_regardless_of_partitioning(
    spark, rows, num_partitions
):
    df = spark.createDataFrame(rows, VERSIONED_SCHEMA).repartition(num_partitions)
    latest_df = latest_by_key(df, ["key"], ["version"], count_as="rows")
    assert collect_rows(latest_df) == [
        (*group[-1], len(group)) for group in group_by_key(rows)
    ]


@property_test_settings
@given(versioned_rows_strategy)
def test_rank_versions_and_superseded_rows_agree_on_latest_row(spark, rows):
    df = spark.createDataFrame(rows, VERSIONED_SCHEMA)
    ranked = [
        (*row, len(group) - i)
        for group in group_by_key(rows)
        for i, row in enumerate(group)
    ]
    assert Counter(
        collect_rows(rank_versions(df, ["key"], ["version"], "rank"))
    ) == Counter(ranked)
    superseded = collect_rows(superseded_rows(df, ["key"], ["version"]).drop("winner"))
    assert superseded == [row[:3] for row in ranked if row[3] > 1]


@pytest.fixture
def stored(spark):
    rows = [(10, 1, "old", "x"), (11, 2, "old", "x"), (12, None, "old", "x")]
    return spark.createDataFrame(rows, "id int, key int, value string, fixed string")


@pytest.fixture
def incoming(spark):
    rows = [(1, None, "y"), (3, "new", "y"), (None, "zero", "y")]
    return spark.createDataFrame(rows, "key int, value string, fixed string")


def test_upsert_updates_matched_inserts_new_and_keeps_unmatched_rows(stored, incoming):
    assert collect_rows(upsert(stored, incoming, ["key"], insert_only=["fixed"])) == [
        (None, None, "zero", "y", "inserted"),
        (None, 3, "new", "y", "inserted"),
        (10, 1, None, "x", "updated"),
        (11, 2, "old", "x", "kept"),
        (12, None, "old", "x", "kept"),
    ]


def test_null_safe_upsert_matches_null_keys(stored, incoming):
    merged_df = upsert(stored, incoming, ["key"], null_safe=True)
    assert collect_rows(merged_df.filter("key IS NULL")) == [
        (12, None, "zero", "y", "updated")
    ]


def test_newer_rows_returns_only_new_keys_and_newer_versions(stored, incoming):
    changes_df = newer_rows(stored, incoming, ["key"], ["value"])
    assert collect_rows(changes_df, "id", "value", "previous.value") == [
        (None, "new", None),
        (12, "zero", "old"),
    ]


def test_insert_missing_does_not_update_existing_rows(stored, incoming):
    result_df = insert_missing(
        stored.drop("id"), incoming.dropna(subset="key"), ["key"]
    )
    assert collect_rows(result_df, "key", "value") == [
        (None, "old"),
        (1, "old"),
        (2, "old"),
        (3, "new"),
    ]


def test_update_from_evaluates_assignments_against_original_values(spark, stored):
    source_df = spark.createDataFrame([(1, "given")], "key int, other string")
    assignments = {"value": F.col("other"), "fixed": F.col("value")}
    updated_df = update_from(stored, source_df, ["key"], assignments).drop("key")
    assert collect_rows(updated_df) == [
        (10, "given", "old"),
        (11, None, "old"),
        (12, None, "old"),
    ]


@pytest.fixture
def skewed(spark):
    """Return rows split into thirds: one hot key, the null key and many low-frequency keys."""
    key_col = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 5000
    )
    return spark.range(60_000, numPartitions=32).select(key_col.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert collect_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_keys_across_partitions(
    spark, as_if_large, configure, skewed
):
    configure({"spark.sql.shuffle.partitions": "32"})
    lookup_df = spark.range(3000).toDF("key").withColumn("value", F.lit(1))
    assert get_largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    assert (
        get_largest_partition_fraction(
            joins.lookup_join(skewed, lookup_df, ["key"], "left")
        )
        < 0.1
    )


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark):
    wide_df = spark.range(1000).withColumn(
        "text", F.struct(F.repeat(F.lit("x"), 100_000))
    )
    assert joins.choose_join_strategy(wide_df) is joins.salted_join
    assert joins.choose_join_strategy(wide_df.drop("text")) is not joins.salted_join


def test_surrogate_keys_are_unique_and_stable_across_task_retries(spark):
    df = (
        spark.range(1000)
        .repartition(4)
        .withColumn("key", F.when(F.col("id") < 50, F.col("id")))
    )
    keyed_df = assign_surrogate_keys(df, "key", after=49, order=["id"])
    keys = dict(collect_rows(fail_first_task_attempt(keyed_df)))
    assert len(set(keys.values())) == 1000
    assert all(
        key == row_id if row_id < 50 else key > 49 for row_id, key in keys.items()
    )
    assert keys == dict(collect_rows(keyed_df))


def test_surrogate_keys_are_unique_when_partition_count_exceeds_stride(
    spark, monkeypatch
):
    monkeypatch.setattr("lendmart.operators.numbering._LEAST_STRIDE", 1)
    df = spark.range(1000, numPartitions=50).withColumn("key", F.lit(None).cast("long"))
    keys = {
        key
        for _, key in collect_rows(
            assign_surrogate_keys(df, "key", after=7, order=["id"])
        )
    }
    assert len(keys) == 1000 and min(keys) > 7


def test_row_numbers_and_running_totals_continue_across_partitions(spark, as_if_large):
    amounts = random.Random(0).sample(range(-500, 5000), 700)
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount long")
    amounts_desc = sorted(amounts, reverse=True)
    numbered_df = with_row_number(df, [F.desc("amount")], "position", after=100)
    assert collect_rows(numbered_df, "position", "amount") == list(
        enumerate(amounts_desc, 101)
    )
    totals_df = with_running_totals(df, [F.desc("amount")], "amount")
    assert collect_rows(totals_df, "position", "running_total") == list(
        enumerate(accumulate(amounts_desc), 1)
    )
    assert set(collect_rows(totals_df, "row_count", "grand_total")) == {
        (700, sum(amounts))
    }


def test_repeat_rows_spreads_large_counts_across_partitions(spark, as_if_large):
    df = spark.createDataFrame(
        [("many", 10_001), ("one", 1), ("none", 0)], "name string, n long"
    )
    repeated_df = repeat_rows(df, "n", block=100)
    assert collect_rows(repeated_df.groupBy("name").count()) == [
        ("many", 10_001),
        ("one", 1),
    ]
    assert get_largest_partition_fraction(repeated_df) < 0.3


def test_connected_components_handles_long_chains_and_hubs(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(1, 100), range(2, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5000, leaf) for leaf in range(4000, 4200)),
        *[(7000, 7000), (7001, None), (2, 1), (2, 1)],
    ]
    roots = dict(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    assert roots == {
        **dict.fromkeys(range(2, 101), 1),
        **dict.fromkeys(range(1001, 1100), 1000),
        **dict.fromkeys([*range(4001, 4200), 5000], 4000),
    }


def test_validity_periods_span_partition_boundaries(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "100"})
    rng = random.Random(0)
    start = datetime(2024, 1, 1)
    records = [
        (
            key,
            start + timedelta(minutes=minute),
            rng.choice([None, "a", "a", "a", "a", "b"]),
        )
        for key, size in enumerate([200, 1, 1, 1, 2, 1, 3, 200])
        for minute in sorted(rng.sample(range(4000), size))
    ]
    expected = []
    for history in group_by_key(records):
        changes = [next(run) for _, run in groupby(history, lambda record: record[2])]
        end_times = [time for _, time, _ in changes[1:]] + [None]
        for version, ((key, time, value), end_time) in enumerate(
            zip(changes, end_times), 1
        ):
            expected.append((key, version, value, time, end_time))
    df = spark.createDataFrame(records, "key int, time timestamp_ntz, value string")
    assert collect_rows(build_validity_periods(df, "key", "time")) == expected


def test_as_of_join_returns_latest_state_including_nulls(spark):
    days = [date(2024, 1, day) for day in range(1, 6)]
    state_rows = [(1, days[1], "a"), (1, days[3], None)]
    states_df = spark.createDataFrame(state_rows, "k int, d date, v string")
    probes_df = spark.createDataFrame(
        [(1, day) for day in days * 2] + [(2, days[4])], "k int, d date"
    )
    actual = [
        value for _, _, value in collect_rows(as_of(probes_df, states_df, "k", "d"))
    ]
    assert actual == [None, "a", "a", None, None, None]


def test_finds_frequent_values_in_high_cardinality_column(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 100 == 0, -1).when(id_col % 125 == 1, -2).otherwise(id_col)
    )
    df = spark.range(50_000, numPartitions=7).select(value_col.alias("v"))
    assert collect_rows(find_frequent_values(df, "v", 0.01)) == [(-1, 500)]
