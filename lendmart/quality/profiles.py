"""Sketch-based profiling of the raw feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.money import coalesce_zero
from lendmart.model import FEEDS, TEXT, Feeds, FeedSpec, Field
from lendmart.operators.rows import union_all
from lendmart.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_frequent_values,
    merge_bucket,
)


def profile_feeds(feeds: Feeds) -> DataFrame:
    """Return exact row, null and blank counts and an approximate distinct count per feed column."""
    return union_all(_profile_feed(feeds[feed], feed) for feed in FEEDS)


def find_busiest_accounts(repayments: DataFrame, min_share: float) -> DataFrame:
    """Return the loans and customers that account for at least `min_share` of repayment records."""
    return union_all(
        find_frequent_values(repayments, column, min_share).select(
            F.lit(column).alias("key_column"),
            F.col("value").cast("string").alias("key_value"),
            F.col("rows").alias("row_estimate"),
        )
        for column in ("loan_id", "customer_id")
    )


def _profile_feed(df: DataFrame, feed: FeedSpec) -> DataFrame:
    fields = feed.fields + feed.lineage
    partial_profiles = (
        df.select("*", merge_bucket())
        .groupBy("lane")
        .agg(F.count("*").alias("rows"), *map(_partial_profile, fields))
    )
    profiles = partial_profiles.agg(
        F.array(*map(_merged_profile, fields)).alias("profiles")
    )
    return profiles.select(F.lit(feed.name).alias("source_table"), F.inline("profiles"))


def _partial_profile(field: Field) -> Column:
    value = F.col(field.name)
    blank_count = F.count_if(F.trim(value) == "") if field.type == TEXT else F.lit(0)
    return F.struct(
        F.count(value).alias("filled"),
        blank_count.alias("blanks"),
        distinct_sketch(value).alias("sketch"),
    ).alias(field.name)


def _merged_profile(field: Field) -> Column:
    partial = F.col(field.name)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        coalesce_zero(F.sum("rows")).alias("row_count"),
        coalesce_zero(F.sum(F.col("rows") - partial["filled"])).alias("null_count"),
        coalesce_zero(F.sum(partial["blanks"])).alias("blank_count"),
        distinct_estimate(partial["sketch"]).alias("distinct_estimate"),
    )
