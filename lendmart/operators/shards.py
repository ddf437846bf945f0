"""Sharding that lets a deduplication, a merge and a partitioned write share one shuffle.

A shard is the set of rows processed by one task. It holds all rows for its keys and spans only a
few table partitions. Operators add the `SHARD` column to their keys when it is present, which
lets Spark reuse the existing partitioning instead of shuffling again.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD = "_shard"
LEAST_ROWS, MOST_ROWS = 20_000, 500_000

_NUM_HASH_BUCKETS = 64


class PartitionStats(NamedTuple):
    """Row counts per table partition, and whether any key has too many rows for one shard."""

    sizes: Counter
    has_hot_key: bool


def collect_partition_stats(
    df: DataFrame, partition: Column, keys: Sequence[str]
) -> PartitionStats:
    """Count rows per partition, and detect hot keys from unusually large key hash buckets."""
    bucket_counts = df.groupBy(
        partition.alias("part"), F.pmod(F.hash(*keys), F.lit(_NUM_HASH_BUCKETS))
    ).count()
    partition_counts = (
        bucket_counts.groupBy("part").agg(F.sum("count"), F.max("count")).collect()
    )
    return PartitionStats(
        Counter(
            {partition_value: size for partition_value, size, _ in partition_counts}
        ),
        any(
            max_bucket_size - 2 * size / _NUM_HASH_BUCKETS > MOST_ROWS
            for _, size, max_bucket_size in partition_counts
        ),
    )


def repartition_by_shard(
    df: DataFrame,
    partition: Column,
    keys: Sequence[str],
    partition_sizes: Mapping[int, int],
) -> DataFrame:
    """Repartition rows into evenly sized shards.

    Each integer partition value gets a contiguous range of positions as long as its size, and a
    key is hashed to a position in its partition's range. DataFrames sharded with the same
    `partition_sizes` are co-partitioned. The sizes affect load balancing, never which rows are
    grouped or joined.
    """
    total_rows = sum(partition_sizes.values())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1, ceil(total_rows / MOST_ROWS), min(parallelism, total_rows // LEAST_ROWS)
    )
    partition_values = sorted(
        partition_value
        for partition_value in partition_sizes
        if partition_value is not None
    )
    sizes = [partition_sizes[partition_value] for partition_value in partition_values]

    def lookup_by_partition(values: Sequence[int], default: int) -> Column:
        entries = ", ".join(
            f"{partition_value}, {value}L"
            for partition_value, value in zip(partition_values, values)
        )
        partition_map = F.expr(f"map({entries})").cast("map<int, long>")
        return F.coalesce(F.try_element_at(partition_map, partition), F.lit(default))

    position = lookup_by_partition([0, *accumulate(sizes)], 0) + F.pmod(
        F.xxhash64(*keys), lookup_by_partition(sizes, total_rows or 1)
    )
    shard_id = (position / (total_rows // num_shards + 1)).cast("int")
    return df.withColumn(SHARD, shard_id).repartitionById(num_shards, SHARD)


def get_shard_columns(*dfs: DataFrame) -> list[str]:
    """Return `[SHARD]` as an extra grouping or join key if all inputs are sharded, else `[]`."""
    return [SHARD] if all(SHARD in df.columns for df in dfs) else []
