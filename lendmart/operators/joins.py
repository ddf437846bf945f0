"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from lendmart.folders import materialize

BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if it has at least this share of a sample, so at most 1 / HOT_KEY_MIN_SHARE are hot.
HOT_KEY_MIN_SHARE = 0.001
SAMPLE_FRACTION = 0.01
MIN_SALTS = 64

_ROW_OVERHEAD_BYTES = 32
_VALUE_BYTES = 16


def build_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str], null_safe: bool = False
) -> Column:
    """Build an equi-join condition on `keys` between two aliased DataFrames."""
    operator = "<=>" if null_safe else "="
    return F.expr(
        " AND ".join(
            f"{left_alias}.`{key}` {operator} {right_alias}.`{key}`" for key in keys
        )
    )


def join_on_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that preserves the column order of `rows`."""
    joined = rows.alias("l").join(
        other.alias("r"), build_join_condition("l", "r", keys, null_safe), how
    )
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(
        "l.*", *(f"r.{name}" for name in other.columns if name not in keys)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Join to a lookup with one row per key, using a broadcast join if small, else a salted join.

    The lookup is evaluated an extra time to estimate its size, so materialize it if it is
    expensive. A salted join also evaluates `rows` an extra time for sampling; set `costly_rows`
    to materialize them first in that case.
    """
    join_fn = choose_join_strategy(lookup)
    if costly_rows and join_fn is salted_join:
        rows = materialize(rows, "sampled")
    return join_fn(rows, lookup, keys, how, null_safe)


def choose_join_strategy(lookup: DataFrame) -> Callable[..., DataFrame]:
    """Return the join function suited to the size of `lookup`. It also suits any smaller table."""
    return _broadcast_join if fits_broadcast(lookup) else salted_join


def fits_broadcast(lookup: DataFrame) -> bool:
    return estimate_size_bytes(lookup) <= BROADCAST_BYTES


def _broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    return join_on_keys(rows, F.broadcast(lookup), keys, how, null_safe)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys to spread their rows across many tasks.

    Only the lookup rows of hot keys are replicated. Hot key detection affects load balancing,
    never the result. The salt comes from the row's input partition ID, so it separates even
    identical rows and is stable across task retries.
    """
    is_hot = F.xxhash64(*keys).isin(_find_hot_key_hashes(rows, keys))
    num_salts = max(
        MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_rows = rows.withColumn("_salt", row_salt)
    salted_lookup = lookup.withColumn("_salt", lookup_salts)
    return join_on_keys(
        salted_rows, salted_lookup, [*keys, "_salt"], how, null_safe
    ).drop("_salt")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return a conservative (high) estimate of the memory that the rows take in a hash table."""
    column_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return (
        rows.agg(F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_VALUE_BYTES).cast("long")
    match data_type:
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                base_size,
            )
        case StringType() | BinaryType():
            return base_size + F.coalesce(F.octet_length(value), F.lit(0))
        case ArrayType(elementType=NumericType()):
            return base_size + base_size * F.coalesce(F.array_size(value), F.lit(0))
        case ArrayType() | MapType():
            raise TypeError(
                "A lookup table may hold no maps, and only arrays of numbers"
            )
    return base_size


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    sample = rows.select(F.xxhash64(*keys).alias("hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    counts = sample.rollup("hash").agg(F.count("*").alias("rows"))
    # The rollup's grand total has the highest count and a null hash.
    top_counts = counts.orderBy(F.desc("rows")).head(int(1 / HOT_KEY_MIN_SHARE) + 1)
    return [
        row.hash
        for row in top_counts
        if row.hash is not None
        and row.rows >= max(2, HOT_KEY_MIN_SHARE * top_counts[0].rows)
    ]
