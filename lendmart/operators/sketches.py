"""Mergeable sketches for counts that would otherwise shuffle every distinct value."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error below 1%.
_HLL_LOG_REGISTERS = 14
_NUM_MERGE_BUCKETS = 256
# This many counters per candidate keeps the count error below a fifth of the `min_share` threshold.
_TRACKED_PER_CANDIDATE = 10


def merge_bucket() -> Column:
    """Return the grouping column `lane` for the first stage of a two-stage sketch merge.

    A large scan yields one sketch per task. Merging them by bucket first leaves the final task
    at most a few hundred sketches, regardless of the number of tasks.
    """
    return (F.spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LOG_REGISTERS
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Aggregate sketches into an estimate of their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each `value` making up at least `min_share` of non-nulls, with its count in `rows`.

    A frequent-items sketch selects 2 / `min_share` candidates, which include every such value. A
    second scan counts the candidates exactly and puts all other values in a single group.
    """
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    max_candidates = math.ceil(2 / min_share)
    max_items_tracked = _TRACKED_PER_CANDIDATE * max_candidates
    candidates = (
        values.select("value", merge_bucket())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            )
        )
        # Group by a constant: a global aggregate fails when there are no sketches to combine.
        .groupBy(F.lit("all lanes"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch")
        )
        .selectExpr(
            f"explode(approx_top_k_estimate(sketch, {max_candidates}).item) AS candidate"
        )
    )
    joined = values.join(
        F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias("value")).agg(
        F.count("*").alias("rows")
    )
    return (
        counts.withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
        .filter(
            F.col("value").isNotNull()
            & (F.col("rows") / F.col("all_rows") >= min_share)
        )
        .select("value", "rows")
    )
