"""Operators that merge incoming rows into a stored table. The caller writes the result."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.operators.joins import build_join_condition, join_on_keys
from lendmart.operators.shards import get_shard_columns

# The audit column that `upsert` adds, and its values.
MERGE_ACTION = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# The struct column in which `newer_rows` returns the values that a row replaces.
PREVIOUS = "previous"


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    insert_only: Collection[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Upsert `incoming` into `stored` and return the result with each row's `MERGE_ACTION`.

    Matched rows take the incoming values, including nulls, except in the `insert_only` columns.
    Unmatched incoming rows are inserted and unmatched stored rows are kept. A stored column
    missing from `incoming`, such as a surrogate key, is preserved, and is null in inserted rows.
    Keys containing a null never match unless `null_safe`. `incoming` must have one row per key.
    """
    joined = (
        stored.withColumn("_is_stored", F.lit(True))
        .alias("old")
        .join(
            incoming.withColumn("_is_incoming", F.lit(True)).alias("new"),
            _is_match(stored, incoming, keys, null_safe),
            "full_outer",
        )
    )
    is_stored = F.col("_is_stored")
    is_incoming = F.col("_is_incoming")

    def merge_column(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        if name not in incoming.columns:
            return old
        if name in insert_only:
            return F.when(is_stored, old).otherwise(new)
        return F.when(is_incoming, new).otherwise(old)

    action = (
        F.when(is_stored & is_incoming, UPDATED)
        .when(is_stored, KEPT)
        .otherwise(INSERTED)
    )
    output_columns = [merge_column(name).alias(name) for name in stored.columns]
    return joined.select(*output_columns, action.alias(MERGE_ACTION))


def newer_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or are greater by `order` than the stored row.

    The result has the stored table's columns, plus the replaced `order` values in `PREVIOUS`,
    which is null for a new key. Key matching is null-safe. Applying these rows is idempotent and
    gives the same table regardless of the order in which batches arrive.
    """
    joined = (
        incoming.withColumn("_version", F.struct(*order))
        .alias("new")
        .join(
            stored.withColumn(PREVIOUS, F.struct(*order)).alias("old"),
            _is_match(stored, incoming, keys, null_safe=True),
            "left",
        )
    )
    is_newer = F.col(PREVIOUS).isNull() | (F.col("_version") > F.col(PREVIOUS))
    output_columns = [
        f"{'new' if name in incoming.columns else 'old'}.{name}"
        for name in stored.columns
    ]
    return joined.filter(is_newer).select(*output_columns, PREVIOUS)


def find_new_rows(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `stored`."""
    return join_on_keys(df, stored.select(*keys), keys, "left_anti", null_safe)


def insert_missing(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows unchanged, plus the incoming rows whose key is new."""
    return stored.unionByName(find_new_rows(incoming, stored, keys))


def update_from(
    stored: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update every stored row from its match in `source`, which must have one row per key.

    All assignments see the pre-update values. The `source` columns are null for unmatched rows.
    """
    joined = stored.join(source, list(keys), "left").withColumns(dict(assignments))
    return joined.select(*dict.fromkeys([*stored.columns, *assignments]))


def _is_match(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], null_safe: bool
) -> Column:
    """Build the join condition between `old` and `new`, including the shard if both have one."""
    keys_match = build_join_condition("old", "new", keys, null_safe)
    shard_columns = get_shard_columns(stored, incoming)
    return (
        keys_match & build_join_condition("old", "new", shard_columns)
        if shard_columns
        else keys_match
    )
