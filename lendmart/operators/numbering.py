"""Surrogate keys, global row numbers and running totals, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.folders import materialize

SortOrder = Sequence[Column | str]

_PARTITION_COUNT_CONFIGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_LEAST_STRIDE = 100_000

# `monotonically_increasing_id` stores a row's index within its partition in the lower 33 bits.
_MAX_ROWS_PER_PARTITION = 2**33


def assign_surrogate_keys(
    df: DataFrame, key: str, after: int, order: SortOrder
) -> DataFrame:
    """Assign unique keys greater than `after` to the rows whose `key` is null, without a shuffle.

    A key combines the row's index within its partition with the partition ID, so keys have gaps.
    The partition ID is the low-order part, modulo a stride of at least the session's partition
    count, which leaves room for millions of loads. Partitions are sorted by `order` first, so a
    retried task assigns the same keys. Another query may be partitioned differently, so
    materialize the result.
    """
    conf = df.sparkSession.conf
    stride = max(
        _LEAST_STRIDE,
        *(int(conf.get(name, None) or 0) for name in _PARTITION_COUNT_CONFIGS),
    )
    row_index = F.monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION
    partition_id = F.spark_partition_id()
    # An odd number times a power of two stays unique even if there are over `stride` partitions.
    high_part = (2 * row_index + 1) * F.pow(2, F.floor(partition_id / stride)).cast(
        "long"
    )
    new_key = after + high_part * stride + partition_id % stride
    return df.sortWithinPartitions(*order).withColumn(key, F.coalesce(key, new_key))


def with_row_number(
    df: DataFrame, order: SortOrder, output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in `output_column`, sorted by `order`, from `after + 1`."""
    partitioned = range_partition_and_sort(df, order)
    range_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_place").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_range")) - F.col("last") + after
    with_offsets = _with_range_summary(
        partitioned, range_stats.select("_range", offset.alias("_shift"))
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, amount_column: str
) -> DataFrame:
    """Add each row's `position` by `order` and the inclusive `running_total` of `amount_column`.

    Also adds the table's `row_count` and `grand_total`. `amount_column` must not contain nulls.
    """
    partitioned = range_partition_and_sort(df, order)
    range_totals = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.sum(amount_column).alias("amount")
    )
    cumulative_window = Window.orderBy("_range")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary = range_totals.select(
        "_range",
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("_rows_before"),
        (F.sum("amount").over(cumulative_window) - F.col("amount")).alias(
            "_amount_before"
        ),
        F.sum("rows").over(full_window).alias("row_count"),
        F.sum("amount").over(full_window).alias("grand_total"),
    )
    range_window = Window.partitionBy("_range").orderBy("_place")
    return _with_range_summary(partitioned, summary).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(range_window)).alias("position"),
        (F.col("_amount_before") + F.sum(amount_column).over(range_window)).alias(
            "running_total"
        ),
        "row_count",
        "grand_total",
    )


def range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID `_range` and row ID `_place`.

    Row IDs are consecutive within each partition. Range boundaries come from a sample, so the
    result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns), "ranges")


def _with_range_summary(partitioned: DataFrame, summary: DataFrame) -> DataFrame:
    """Join a per-range summary, which has one row per shuffle partition and can be broadcast."""
    return partitioned.join(F.broadcast(summary), "_range")
