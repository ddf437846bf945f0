"""Near-duplicate line removal using only built-in Spark SQL functions.

This is an exact set-similarity join (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With each line's words sorted by ascending frequency, similar lines must share a
word in their short prefixes. Length and positional filters and parity bitmaps (Sandes et al., 2020)
prune most candidate pairs; the rest are verified by Jaccard similarity on the actual words.
"""

import string
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.folders import ScratchFolder
from lendmart.llm.corpus import WHITE_SPACE, select_texts
from lendmart.llm.scratch import store
from lendmart.operators.joins import lookup_join, salted_join

# Words are hashed into shared counters. Collisions affect word order and cost, not correctness.
_COUNTER_BITS = 19
NUM_FREQUENCY_COUNTERS = 1 << _COUNTER_BITS

# Approximate number of candidates per prefix word that a line is compared with in the first pass.
INITIAL_CANDIDATES = 4
LINES_PER_SALT = 1024

_NARROW_BITMAP, _WIDE_BITMAP = 2, 8
_BIT_MASKS = [1 << place for place in range(63)] + [-1 << 63]
_LEVELS_PER_DOUBLING = 2
# Words at this level occur in over 100,000 lines. These hot keys must not land in a single task.
_COMMON_LEVEL = 34
_LEVEL_SHIFT = 56


@dataclass(frozen=True)
class _JaccardThreshold:
    """Integer bounds and pair filters for a minimum Jaccard similarity of `percent`."""

    percent: int

    def prefix_length(self, size: Column) -> Column:
        return (F.floor(size.cast("long") * (100 - self.percent) / 100) + 1).cast("int")

    def reached(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= total_size.cast("long") * self.percent
        )

    def longest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a match whose first shared word is at `position` in this line.

        The remaining words bound the overlap, so this also acts as the length filter.
        """
        return (
            F.floor(
                (size - position).cast("long") * (100 + self.percent) / self.percent
            )
            - size
        )

    @property
    def class_bits(self) -> int:
        """Log2 width of a size class, chosen so that most lines have all their matches in one."""
        return max(1, ceil(3 * log2(100 / self.percent)))

    def size_classes(self, size: Column) -> Column:
        """Return the possible size classes of the smaller line in a pair that includes this one."""
        min_size = F.ceil(size.cast("long") * self.percent / 100)
        log2_bounds = (F.length(F.bin(bound)) - 1 for bound in (min_size, size))
        return F.sequence(
            *((log2_size / self.class_bits).cast("int") for log2_size in log2_bounds)
        )

    def possible(self, bitmap_words: int) -> Column:
        """Return the condition that entries `a` and `b` share a token and pass every filter.

        Each differing parity bit implies a word that occurs in only one of the two lines.
        """
        total_size = F.col("a.size") + F.col("b.size")
        return (
            (F.col("a.token") == F.col("b.token"))
            & (F.col("a.size") <= F.col("b.longest"))
            & (F.col("b.size") <= F.col("a.longest"))
            & self.reached(total_size - _hamming_distance(bitmap_words), total_size * 2)
        )


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove each line whose word set is at least `percent` similar to that of an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, then position. Words are lowercased and
    split on ASCII whitespace. Lines are compared against the original input, so the earlier line
    may itself be removed. Blank lines are always kept; null and empty texts are returned as empty.

    Returns one row per document with the remaining `text`, `n_lines` and `n_removed`. Other edge
    cases follow the package's conventions.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = select_texts(docs)
    threshold = _JaccardThreshold(percent)
    with ScratchFolder(docs.sparkSession, "lines") as scratch:
        hashed = _hash_lines(texts).persist()
        try:
            distinct = store(
                _distinct_lines(hashed, threshold), scratch, compressible=False
            )
        finally:
            hashed.unpersist()
        duplicates = _find_near_duplicate_lines(texts, distinct, threshold, scratch)
        retained_lines = store(_unmatched_per_document(distinct, duplicates))
    return _rebuild_texts(texts, retained_lines)


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )


def _fields(line: Column) -> Column:
    """Split a line into lowercased words. Extra whitespace produces empty strings.

    Splitting on a single literal character is several times faster than splitting on a regex.
    """
    has_other_whitespace = reduce(or_, map(line.contains, "\t\x0b\x0c\r"))
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(line, WHITE_SPACE, " ")
    ).otherwise(line)
    return F.split(F.lower(normalized), " ")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line with the `hashes` of its distinct words."""
    hashes = F.transform(_fields(F.col("line")), lambda word: F.xxhash64(word))
    hashes = F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    return _explode_lines(texts).select("doc_id", "line_no", hashes.alias("hashes"))


def _frequency_levels(lines: DataFrame) -> Column:
    """Return an array with the log-scaled line frequency (level) of each counter's words.

    The array uses one byte per counter so that it fits in the CPU cache. Each byte is the level
    XORed with the top byte of the counter's hashes.
    """
    words = lines.select(F.explode("hashes").alias("word"))
    counters = words.select(_counter_index(F.col("word")).alias("counter"))
    counts = (
        counters.union(lines.sparkSession.range(NUM_FREQUENCY_COUNTERS))
        .groupBy("counter")
        .count()
    )
    level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    xor_mask = level.bitwiseXOR(F.shiftright("counter", _COUNTER_BITS - 8))
    sorted_masks = F.sort_array(F.collect_list(F.shiftleft("counter", 8) + xor_mask))

    def extract_low_byte(packed: Column) -> Column:
        return F.shiftright(F.shiftleft(packed, _LEVEL_SHIFT), _LEVEL_SHIFT).cast(
            "byte"
        )

    return counts.agg(F.transform(sorted_masks, extract_low_byte)).scalar()


def _counter_index(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - _COUNTER_BITS)


def _distinct_lines(lines: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Deduplicate by word set, returning each first line with its `size`, bitmap and `prefix`."""

    def to_sort_key(word_hash: Column) -> Column:
        """Return a key that sorts rare words first, non-nullable so Spark sorts primitive longs."""
        xor_mask = F.coalesce(
            F.col("levels")[_counter_index(word_hash)].cast("long"), F.lit(0)
        )
        return F.shiftleft(xor_mask, _LEVEL_SHIFT).bitwiseXOR(word_hash)

    # `levels` is referenced only once, so Spark inlines it instead of copying it into every row.
    tokenized = lines.withColumn("levels", _frequency_levels(lines)).select(
        "doc_id",
        "line_no",
        F.sort_array(F.transform("hashes", to_sort_key)).alias("tokens"),
    )
    bitmap = _bitmap_columns("tokens", _NARROW_BITMAP)
    sketches = tokenized.withColumns(
        {
            "digest": F.xxhash64("tokens"),
            "size": F.size("tokens"),
            "prefix": F.slice("tokens", 1, threshold.prefix_length(F.size("tokens"))),
            **bitmap,
        }
    )
    first_line = F.min(F.struct("doc_id", "line_no", "prefix")).alias("first")
    deduplicated = sketches.groupBy("digest", "size", *bitmap).agg(first_line)
    has_common = _is_common(F.array_max("first.prefix")).alias("has_common")
    return deduplicated.select("first.*", "size", *bitmap, has_common)


def _is_common(token: Column) -> Column:
    return F.shiftright(token, _LEVEL_SHIFT) >= _COMMON_LEVEL


def _bitmap_columns(hashes_col: str, words: int) -> dict[str, Column]:
    """Build a parity bitmap as `words` 64-bit columns, in which each hash toggles one bit.

    `words` must be a power of two.
    """

    def build_bitmap_word(index: int) -> Column:
        masks = [0] * 64 * index + _BIT_MASKS + [0] * 64 * (words - index - 1)
        mask_sql = f"array({'L, '.join(map(str, masks))}L)[value & {len(masks) - 1}]"
        return F.expr(
            f"aggregate({hashes_col}, 0L, (bits, value) -> bits ^ {mask_sql})"
        )

    return {f"bits{index}": build_bitmap_word(index) for index in range(words)}


def _hamming_distance(words: int) -> Column:
    return sum(
        F.expr(f"bit_count(a.bits{index} ^ b.bits{index})") for index in range(words)
    )


def _find_near_duplicate_lines(
    texts: DataFrame,
    distinct: DataFrame,
    threshold: _JaccardThreshold,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the distinct lines that are similar to an earlier line.

    Most near-duplicates match the first line indexed under one of their tokens, so that candidate
    (`guess`) is verified before falling back to a search.
    """
    line_key = ["doc_id", "line_no"]
    entries = store(_candidate_entries(distinct, threshold), scratch)
    lines = entries.select(*line_key, "guess").repartition("doc_id").groupBy(*line_key)
    lines = store(lines.agg(F.min("guess").alias("guess")), scratch)
    word_sets = store(
        _word_sets(texts, store(_collect_lines_per_document(lines), scratch)), scratch
    )
    fast_path_pairs = lines.filter("guess IS NOT NULL").select(*line_key, "guess.*")
    fast_path_matches = store(
        _verify_pairs(fast_path_pairs, word_sets, threshold), scratch
    )

    entries = lookup_join(
        entries, fast_path_matches.withColumn("guessed", F.lit(True)), line_key, "left"
    )
    entries = entries.withColumn(
        "searches", F.col("follows") & F.col("guessed").isNull()
    )
    probe_tokens = store(entries.filter("searches").select("token").distinct(), scratch)
    entries = lookup_join(entries, probe_tokens, ["token"], "left_semi")
    entries = store(entries.drop("follows", "guess", "guessed"), scratch)
    return fast_path_matches.union(
        _search_earlier_matches(entries, word_sets, threshold, scratch)
    )


def _search_earlier_matches(
    entries: DataFrame,
    word_sets: DataFrame,
    threshold: _JaccardThreshold,
    scratch: ScratchFolder,
) -> DataFrame:
    """Probe with the entries flagged `searches` and return the lines that match an earlier line.

    One match is enough to remove a line, which avoids an all-pairs comparison within a cluster of
    near-duplicates. Each line is first verified against the closest of a few sampled candidates,
    and only the lines still unmatched are compared with all their candidates.
    """
    line_key = ["doc_id", "line_no"]
    word_sets = store(_semi_join_lines(word_sets, entries), scratch)
    token_stats = entries.groupBy("token").agg(
        F.count("*").alias("members"), F.min(F.struct(*line_key)).alias("earliest")
    )
    entries = salted_join(entries, token_stats.filter("members > 1"), ["token"])
    is_sampled = F.pmod(F.xxhash64(*line_key), F.col("members")) < INITIAL_CANDIDATES
    entries = entries.withColumns(
        {
            "tried_first": is_sampled | (F.struct(*line_key) == F.col("earliest")),
            "salts": F.ceil(F.col("members") / LINES_PER_SALT),
        }
    )
    entries = store(
        entries.drop("members", "earliest").join(_wide_bitmaps(word_sets), line_key),
        scratch,
    )
    probes = entries.filter("searches")

    initial_pairs = _candidates(
        _salt_entries(probes),
        _replicate_entries(entries.filter("tried_first")),
        threshold,
    )
    best_candidate = F.min(F.struct("distance", "earlier_doc", "earlier_line")).alias(
        "partner"
    )
    initial_pairs = (
        initial_pairs.groupBy(*line_key)
        .agg(best_candidate)
        .select(*line_key, "partner.*")
    )
    initial_matches = store(
        _verify_pairs(store(initial_pairs, scratch), word_sets, threshold), scratch
    )

    unmatched_probes = probes.join(initial_matches, line_key, "left_anti")
    remaining_pairs = _candidates(
        _replicate_entries(unmatched_probes), _salt_entries(entries), threshold
    )
    remaining_pairs = store(remaining_pairs.drop("distance").distinct(), scratch)
    return initial_matches.union(_verify_pairs(remaining_pairs, word_sets, threshold))


def _entries(distinct: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Build an inverted index with one entry per line, prefix word and size class.

    The join key `token` combines the word and size class. Two lines join only in the class of the
    smaller one, so most pairs with very different sizes are never generated.
    """
    size = F.col("size")
    size_class = F.col("size_class")
    class_min = F.expr(f"shiftleft(1L, size_class * {threshold.class_bits})")
    class_max = F.shiftleft(class_min, threshold.class_bits) - 1
    max_match_size = threshold.longest_partner(size, F.col("position"))
    with_size_class = distinct.withColumn(
        "size_class", F.explode(threshold.size_classes(size))
    )
    entries = with_size_class.select(
        "*", F.posexplode("prefix").alias("position", "word")
    ).withColumns(
        {
            "token": F.col("word").bitwiseXOR(size_class),
            "longest": F.least(max_match_size, F.when(size > class_max, class_max)),
        }
    )
    return entries.filter(F.col("longest") >= class_min)


def _candidate_entries(distinct: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Return the index entries, pruning rare-token entries that cannot match another line.

    `follows` is true unless the entry is known to be the first for its token. `guess` identifies
    that first line if the pair passes the filters.
    """
    is_common = _is_common(F.col("token"))
    rare_entries = _entries(distinct, threshold).filter(~is_common)
    common_entries = _entries(distinct.filter("has_common"), threshold).filter(
        is_common
    )
    is_different_line = (F.col("a.doc_id") != F.col("b.doc_id")) | (
        F.col("a.line_no") != F.col("b.line_no")
    )
    may_match = threshold.possible(_NARROW_BITMAP) & is_different_line
    rare_candidates = rare_entries.alias("a").join(
        rare_entries.alias("b"), may_match, "left_semi"
    )

    columns = ["doc_id", "line_no", "token", "size", "longest"]
    entry = F.struct(*columns, *(f"bits{index}" for index in range(_NARROW_BITMAP)))
    first_entry = F.min(entry).over(Window.partitionBy("token"))
    with_guess = rare_candidates.select(
        *columns, entry.alias("a"), first_entry.alias("b")
    ).select(
        *columns,
        is_different_line.alias("follows"),
        F.when(may_match, F.struct(*_match_candidate_columns(_NARROW_BITMAP))).alias(
            "guess"
        ),
    )
    return with_guess.union(common_entries.select(*columns, F.lit(True), F.lit(None)))


def _match_candidate_columns(bitmap_words: int) -> list[Column]:
    """Return the bitmap Hamming distance between entries `a` and `b`, and the line key of `b`."""
    return [
        _hamming_distance(bitmap_words).alias("distance"),
        F.col("b.doc_id").alias("earlier_doc"),
        F.col("b.line_no").alias("earlier_line"),
    ]


def _collect_lines_per_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos"))


def _unmatched_per_document(distinct: DataFrame, matched: DataFrame) -> DataFrame:
    """Collect each document's distinct line numbers that are not in `matched`.

    Repartitions first because a document's lines are too scattered for partial aggregation to help.
    """
    combined = distinct.select("doc_id", "line_no").unionByName(
        matched.withColumnRenamed("line_no", "matched"), allowMissingColumns=True
    )
    unmatched = F.array_except(F.collect_list("line_no"), F.collect_list("matched"))
    return (
        combined.repartition("doc_id")
        .groupBy("doc_id")
        .agg(unmatched.alias("line_nos"))
    )


def _semi_join_lines(lines: DataFrame, selected_lines: DataFrame) -> DataFrame:
    line_key = ["doc_id", "line_no"]
    return lookup_join(
        lines, selected_lines.select(line_key).distinct(), line_key, "left_semi"
    )


def _word_sets(texts: DataFrame, selected_lines: DataFrame) -> DataFrame:
    """Return each selected line's distinct `words` as a string, which shuffles faster than an array."""
    docs = lookup_join(texts, selected_lines, ["doc_id"]).withColumn(
        "lines", F.split("text", "\n")
    )
    lines = docs.select("doc_id", "lines", F.explode("line_nos").alias("line_no"))
    lines = lines.select(
        "doc_id", "line_no", F.col("lines")[F.col("line_no")].alias("line")
    )
    word_sets = lines.withColumn(
        "words", F.array_except(_fields(F.col("line")), F.lit([""]))
    )
    joined_words = F.array_join("words", " ").alias("words")
    return word_sets.select(
        "doc_id", "line_no", joined_words, F.size("words").alias("size")
    )


def _wide_bitmaps(word_sets: DataFrame) -> DataFrame:
    """Compute a wide parity bitmap for each word set.

    A grouped aggregation takes a single pass, whereas `_bitmap_columns` takes one per column.
    """
    words = word_sets.select(
        "doc_id", "line_no", F.explode(F.split("words", " ")).alias("word")
    )
    bit_positions = words.withColumn(
        "place", F.hash("word").bitwiseAND(64 * _WIDE_BITMAP - 1)
    )
    xor_template = "bit_xor(if(shiftright(place, 6) = {0}, shiftleft(1L, place & 63), 0L)) AS bits{0}"
    bitmap = (F.expr(xor_template.format(index)) for index in range(_WIDE_BITMAP))
    return bit_positions.groupBy("doc_id", "line_no").agg(*bitmap)


def _salt_entries(entries: DataFrame) -> DataFrame:
    """Add a salt that spreads the entries of a skewed token across several tasks."""
    return entries.withColumn(
        "salt", F.pmod(F.xxhash64("line_no", "doc_id"), F.col("salts"))
    )


def _replicate_entries(entries: DataFrame) -> DataFrame:
    """Replicate each entry once for every salt value of its token."""
    return entries.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )


def _candidates(
    later: DataFrame, earlier: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the pairs of a line and an earlier line that pass the filters."""
    is_later = (F.col("a.doc_id") > F.col("b.doc_id")) | (
        (F.col("a.doc_id") == F.col("b.doc_id"))
        & (F.col("a.line_no") > F.col("b.line_no"))
    )
    join_condition = (
        (F.col("a.salt") == F.col("b.salt"))
        & is_later
        & threshold.possible(_WIDE_BITMAP)
    )
    pairs = later.alias("a").join(earlier.alias("b"), join_condition)
    return pairs.select(
        "a.doc_id", "a.line_no", *_match_candidate_columns(_WIDE_BITMAP)
    )


def _verify_pairs(
    pairs: DataFrame, word_sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    earlier_keys = pairs.select("earlier_doc", "earlier_line").toDF("doc_id", "line_no")
    later_sets = _semi_join_lines(word_sets, pairs)
    earlier_sets = _semi_join_lines(word_sets, earlier_keys)
    earlier_sets = earlier_sets.toDF(
        "earlier_doc", "earlier_line", "earlier_words", "earlier_size"
    )
    joined = pairs.join(earlier_sets, ["earlier_doc", "earlier_line"]).join(
        later_sets, ["doc_id", "line_no"]
    )
    overlap = F.size(
        F.array_intersect(F.split("words", " "), F.split("earlier_words", " "))
    )
    is_similar = threshold.reached(overlap, F.col("size") + F.col("earlier_size"))
    return joined.filter(is_similar).select("doc_id", "line_no")


def _rebuild_texts(texts: DataFrame, kept: DataFrame) -> DataFrame:
    joined = lookup_join(texts, kept, ["doc_id"], "left").withColumn(
        "lines", F.split("text", "\n")
    )
    whitespace = F.lit(string.whitespace)
    blank_line_nos = F.transform(
        "lines", lambda line, index: F.when(F.ltrim(line, whitespace) == "", index)
    )
    retained_line_nos = F.sort_array(
        F.array_union(
            F.array_compact(blank_line_nos), F.coalesce("line_nos", F.array())
        )
    )
    return joined.withColumn("staying", retained_line_nos).select(
        "doc_id",
        F.array_join(
            F.transform("staying", lambda index: F.col("lines")[index]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("staying")).cast("long").alias("n_removed"),
    )
