"""Temporal operators on per-key history: validity periods and as-of joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.numbering import range_partition_and_sort


def build_validity_periods(records: DataFrame, key: str, time_column: str) -> DataFrame:
    """Convert records, one per key and time, into SCD Type 2 validity periods.

    Records with unchanged values are dropped. The others keep their values and get `version_no`,
    `valid_from` and an exclusive `valid_to`, which is null for the latest version.

    The records are range-partitioned evenly, so the history of one key may span many tasks. Only
    the first and last key of a range can cross a boundary, so only those need reconciling.
    """
    values = F.struct(
        *(name for name in records.columns if name not in (key, time_column))
    )
    timeline = records.select(
        key, F.col(time_column).alias("valid_from"), values.alias("values")
    )
    partitioned = range_partition_and_sort(timeline, [key, "valid_from"])

    # Both broadcast tables have at most two rows per range.
    boundary_keys = partitioned.groupBy("_range").agg(
        F.explode(F.array(F.min(key), F.max(key))).alias(key)
    )
    boundary_rows = partitioned.join(
        F.broadcast(boundary_keys.select(key)), key, "left_semi"
    )
    boundary_adjustments = F.broadcast(
        _compute_range_boundaries(_steps(boundary_rows, key), key)
    )
    return (
        _steps(partitioned, key)
        .join(boundary_adjustments, [key, "_range"], "left")
        .fillna(0, ["carried_over", "shift"])
        .filter(F.col("step") > F.col("carried_over"))
        .select(
            key,
            (F.col("step") + F.col("shift")).cast("int").alias("version_no"),
            "values.*",
            "valid_from",
            F.coalesce("next_step", "next_change").alias("valid_to"),
        )
    )


def _steps(partitioned: DataFrame, key: str) -> DataFrame:
    """Drop consecutive duplicates within each key and range, and number the rest in `step`."""
    range_window = Window.partitionBy(key, "_range").orderBy("valid_from")
    return (
        partitioned.withColumn(
            "repeats", F.lag("values").over(range_window).eqNullSafe(F.col("values"))
        )
        .filter(~F.col("repeats"))
        .withColumn("step", F.row_number().over(range_window))
        .withColumn("next_step", F.lead("valid_from").over(range_window))
    )


def _compute_range_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Compute the adjustments that reconcile a key's changes across range boundaries.

    `carried_over` is 1 if the first record repeats the last values of the previous range, `shift`
    is the offset from `step` to the version number, and `next_change` is the time of the first
    change in a later range.
    """
    is_first = F.col("step") == 1
    is_last = F.col("next_step").isNull()
    range_summaries = changes.groupBy(key, "_range").agg(
        F.count("*").alias("steps"),
        F.min("valid_from").alias("first_step"),
        F.min("next_step").alias("second_step"),
        F.max(F.when(is_first, F.col("values"))).alias("opening"),
        F.max(F.when(is_last, F.col("values"))).alias("closing"),
    )
    asc_window = Window.partitionBy(key).orderBy("_range")
    desc_window = Window.partitionBy(key).orderBy(F.desc("_range"))
    later_ranges_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    repeats_previous = F.lag("closing").over(asc_window).eqNullSafe(F.col("opening"))
    carried_over = F.col("carried_over")
    first_change = F.when(carried_over == 1, F.col("second_step")).otherwise(
        F.col("first_step")
    )
    return range_summaries.withColumn(
        "carried_over", repeats_previous.cast("int")
    ).select(
        key,
        "_range",
        carried_over,
        (F.sum(F.col("steps") - carried_over).over(asc_window) - F.col("steps")).alias(
            "shift"
        ),
        F.min(first_change).over(later_ranges_window).alias("next_change"),
    )


def as_of(
    probes: DataFrame, states: DataFrame, key: str, date_column: str
) -> DataFrame:
    """For each distinct key and date in `probes`, return the latest state on or before that date.

    `states` must have one row per key and date. Its other columns are returned, or nulls if there
    is no such state. Both sides are unioned and forward-filled per key, which costs a sort and
    avoids the row explosion of a range join.
    """
    value_columns = [name for name in states.columns if name not in (key, date_column)]
    probe_rows = (
        probes.select(key, date_column).distinct().withColumn("is_probe", F.lit(True))
    )
    state_rows = states.select(
        key, date_column, F.struct(*value_columns).alias("state")
    )
    fill_window = Window.partitionBy(key).orderBy(
        date_column, F.asc_nulls_first("is_probe")
    )
    return (
        state_rows.unionByName(probe_rows, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(fill_window))
        .filter("is_probe")
        .select(key, date_column, "state.*")
    )
