"""Deduplication that keeps the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.operators.joins import lookup_join
from lendmart.operators.numbering import with_row_number
from lendmart.operators.rows import repeat_rows
from lendmart.operators.shards import get_shard_columns


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `keys`, using a predicate that pushes down to Parquet."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row for each key, with the key's row count in `count_as` if given.

    The latest row is the greatest by `order`, with ties broken by the remaining columns, so the
    result never depends on row order or partitioning. Nulls sort lowest, and null keys compare
    equal. Partial aggregation means each task shuffles one row per key, however many versions
    it read.
    """
    keys = [*keys, *get_shard_columns(df)]
    aggregates = [F.max(F.struct(*_ordering_columns(df, keys, order))).alias("_newest")]
    count_columns = [count_as] if count_as else []
    aggregates += [F.count("*").alias(name) for name in count_columns]
    output_columns = [
        name if name in keys else f"_newest.{name}" for name in df.columns
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*output_columns, *count_columns)


def rank_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_column: str
) -> DataFrame:
    """Rank each key's rows in `rank_column`, where 1 is the row that `latest_by_key` keeps.

    A window would sort all versions of a hot key in one task. Instead, the whole table is
    numbered using range partitioning, and ranks are offsets from each key's first row number.
    """
    latest_first = [F.desc(name) for name in _ordering_columns(df, keys, order)]
    numbered = with_row_number(df, [*keys, *latest_first], "_position")
    start_positions = numbered.groupBy(*keys).agg(F.min("_position").alias("_start"))
    joined = lookup_join(numbered, start_positions, keys, null_safe=True)
    return joined.select(
        *df.columns, (F.col("_position") - F.col("_start") + 1).alias(rank_column)
    )


def superseded_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that `latest_by_key` discards, with the retained row as a `winner` struct.

    If the retained row has k identical copies, k - 1 of them are returned.
    """
    row_struct = F.struct(*_ordering_columns(df, keys, order))
    latest = latest_by_key(df, keys, order, count_as="_versions")
    winners = latest.filter(F.col("_versions") > 1).select(
        *keys, row_struct.alias("winner")
    )
    duplicates = lookup_join(df, materialize(winners, "winners"), keys, null_safe=True)
    versions = duplicates.groupBy(*df.columns, "winner").agg(
        F.count("*").alias("_copies")
    )
    discarded_count = F.col("_copies") - (row_struct == F.col("winner")).cast("int")
    return repeat_rows(versions.withColumn("_copies", discarded_count), "_copies")


def _ordering_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [name for name in dict.fromkeys([*order, *df.columns]) if name not in keys]
