"""Pre-filtering rows before a join, using a Bloom filter of the other side's keys.

The filter has at most `WORDS` rows of 64 bits, so it can be broadcast regardless of key count.
More keys only raise the false positive rate; there are no false negatives.
"""

from collections.abc import Sequence
from math import exp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAY_MATCH = "_may_match"
WORDS = 1 << 20
DIGEST_BITS = 40


def with_possible_match(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `MAY_MATCH`, which is false only if the row's key is not in `other`. Null-safe."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    word_index = F.shiftrightunsigned("_hash", 12) % WORDS
    bit_mask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int((_hash >> 6) & 63))"
    )
    bloom_filter = other.select(key_hash.alias("_hash")).groupBy(
        word_index.alias("_word")
    )
    bloom_filter = F.broadcast(bloom_filter.agg(F.bit_or(bit_mask).alias("_bits")))
    probed = df.withColumn("_hash", key_hash).join(
        bloom_filter, word_index == F.col("_word"), "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == bit_mask
    return probed.select(*df.columns, may_match.alias(MAY_MATCH))


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus a few false positives. Nulls compare equal.

    The input is scanned twice, and only a short digest of the keys is shuffled.
    """
    with_digest = df.withColumn(
        "_digest", F.shiftrightunsigned(F.xxhash64(*keys), 64 - DIGEST_BITS)
    )
    # Nearly all digests are distinct, so aggregating before the shuffle would only waste memory.
    counts = (
        with_digest.select("_digest").repartition("_digest").groupBy("_digest").count()
    )
    flagged = with_possible_match(with_digest, counts.filter("count > 1"), ["_digest"])
    return flagged.filter(MAY_MATCH).select(df.columns)


def estimate_false_positive_rate(keys: int) -> float:
    """Estimate the false positive rate of a filter holding the given number of keys."""
    return (1 - exp(-2 * keys / (64 * WORDS))) ** 2
