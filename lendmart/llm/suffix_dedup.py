"""Exact substring deduplication across documents, using distributed prefix doubling.

Suffixes are ranked by increasingly long prefixes (Manber and Myers, 1993): the rank at a position
and the rank at an offset from it form a pair, Spark shuffles the pairs, and sorting them gives
ranks for up to twice the length. Suffixes with a unique rank are discarded (Dementiev et al.,
2008). At the target length, suffixes with equal ranks start with the same substring.

Ranks are only compared for equality, so each shuffle group is sorted independently. A winnowing
prefilter (Schleimer et al., 2003) first excludes text that cannot be duplicated, with no false
negatives. Identical segments are ranked once, and hash collisions cannot cause a removal.

Similar segments are assigned to the same block, which first ranks its suffixes locally. This
resolves substrings that are duplicated within the block or cannot occur in another one. Rank pairs
are shuffled only for the remaining substrings.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.folders import ScratchFolder
from lendmart.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
    split_batches,
)
from lendmart.llm.corpus import select_texts
from lendmart.llm.exchange import MESSAGE_SCHEMA, Exchange, unpack_messages
from lendmart.llm.scratch import store
from lendmart.llm.winnowing import may_occur_elsewhere, find_candidate_segments

BLOCK_POSITIONS = 3 << 19

# Prefixes of up to this many bytes are read as integers and used directly as initial ranks.
_SEED_BYTES = 7
# Sentinel for a back-reference: the distance to an identical pair earlier in the same block.
_SAME_AS_EARLIER = -1

_SEGMENT_SCHEMA = "block int, stretch binary, doc_ids array<long>, starts array<long>"
_SPAN_SCHEMA = "doc_id long, start long, end long"
_LOCAL_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, stretch binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs under a smaller `doc_id`.

    Returns each document's UTF-8 size `n_bytes`, the maximal removed `spans`, and the `kept` bytes,
    which may end mid-character. Substrings are matched against the original input and never cross
    document boundaries; duplicates within one document are retained. Null, empty and shorter texts
    have nothing removed. Other edge cases follow the package's conventions.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    texts = select_texts(docs)
    spans = _find_repeated_spans(texts, length).groupBy("doc_id")
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def prefix_lengths(length: int) -> list[int]:
    """Return the prefix lengths to rank, each at most twice the previous, e.g. 7, 13, 25, 50."""
    half = -(-length // 2)
    return [half, length] if half <= _SEED_BYTES else [*prefix_lengths(half), length]


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping byte ranges of substrings that occur in an earlier document."""
    spark = texts.sparkSession
    with ScratchFolder(spark, "verdicts") as scratch:
        with ScratchFolder(spark, "screened") as candidates_dir:
            segments = store(find_candidate_segments(texts, length), candidates_dir)
            grouped = _build_exchange(segments).deal(segments, F.col("family"))
            resolved = grouped.applyInArrow(
                lambda block: _resolve_within_block(length, block), _LOCAL_RESULT_SCHEMA
            )
            local_results = store(resolved, scratch)
        local_spans = local_results.filter(F.isnull("stretch")).drop("stretch")
        unresolved = local_results.filter(F.isnotnull("stretch")).drop("end")
        return store(
            local_spans.unionByName(_spans_across_blocks(unresolved, length, scratch))
        )


def _build_exchange(stretches: DataFrame) -> Exchange:
    total_bytes = stretches.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
    return Exchange.sized(stretches.sparkSession, total_bytes, BLOCK_POSITIONS)


def _spans_across_blocks(
    stretches: DataFrame, length: int, into: ScratchFolder
) -> DataFrame:
    """Return byte ranges of substrings that also occur in a segment of an earlier document."""
    spark = stretches.sparkSession
    exchange = _build_exchange(stretches)
    with ScratchFolder(spark, "stretches") as scratch, ExitStack() as previous_round:
        grouped = exchange.deal(stretches, F.xxhash64("stretch"))
        blocks = store(
            grouped.applyInArrow(_deduplicate_segments, _SEGMENT_SCHEMA), scratch
        )

        responses = spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
        lengths = prefix_lengths(length)
        for current_length, next_length in zip(lengths, lengths[1:]):
            is_first, is_last = current_length == lengths[0], next_length == length
            emit_pairs = partial(
                _emit_rank_pairs,
                exchange,
                current_length,
                next_length - current_length,
                is_first,
                is_last,
            )
            pairs = _apply_per_block(
                blocks, responses, exchange, emit_pairs, MESSAGE_SCHEMA
            )
            ranked = _apply_per_group(
                pairs, exchange, partial(_rank_pairs, exchange, is_last)
            )
            # Delete the previous round's responses only after the new ones are materialized.
            with previous_round.pop_all():
                responses = store(
                    ranked, previous_round.enter_context(ScratchFolder(spark, "ranks"))
                )
        return store(
            _apply_per_block(
                blocks,
                responses,
                exchange,
                partial(_resolve_spans, length),
                _SPAN_SCHEMA,
            ),
            into,
        )


def _apply_per_block(
    blocks: DataFrame, answers: DataFrame, exchange: Exchange, func, schema: str
):
    cogrouped = exchange.deal(blocks, F.col("block")).cogroup(
        exchange.deliver(answers, 3)
    )
    return cogrouped.applyInArrow(
        lambda block, parcels: func(_Block(block), parcels), schema
    )


def _apply_per_group(pairs: DataFrame, exchange: Exchange, func) -> DataFrame:
    groups = exchange.deliver(pairs, 5)
    return groups.applyInArrow(
        lambda key, parcels: func(key[0].as_py(), parcels), MESSAGE_SCHEMA
    )


def _deduplicate_segments(stretches: pa.Table) -> pa.Table:
    """Return one row per distinct segment, with the document and offset of each occurrence."""
    group_keys = [
        name
        for name in stretches.column_names
        if name not in ("doc_id", "start", "family")
    ]
    grouped = stretches.group_by(group_keys, use_threads=False)
    grouped = grouped.aggregate([("doc_id", "list"), ("start", "list")])
    return grouped.rename_columns({"doc_id_list": "doc_ids", "start_list": "starts"})


class _Block:
    """A block's distinct segments in deterministic order, each followed by one padding position."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("stretch").combine_chunks()
        self.number = rows["block"][0].as_py()
        self.data, offsets = flatten_bytes(self.rows["stretch"])
        self.lengths = np.diff(offsets)
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]
        self.size = len(self.data) + len(self.lengths)

    def seed_ranks(
        self, length: int, is_active: bool | np.ndarray = True
    ) -> np.ndarray:
        """Return the initial ranks. Inactive segments get rank 0, which marks them as unique."""
        padded = np.insert(self.data, np.cumsum(self.lengths), 0).tobytes() + bytes(8)
        packed = np.ndarray(self.size, "<i8", padded, strides=1)
        valid_positions = concat_ranges(
            self.starts, (self.lengths - length + 1) * is_active
        )
        ranks = np.zeros(self.size, np.int64)
        ranks[valid_positions] = (packed[valid_positions] & ((1 << 8 * length) - 1)) + 1
        return ranks

    def answered(self, parcels: pa.Table, default: int | np.ndarray) -> np.ndarray:
        """Return the response for every position, resolving back-references to earlier ones."""
        positions, distances, responses = unpack_messages(parcels, 3)
        values = np.full(self.size, default)
        values[positions[distances == 0]] = responses[distances == 0]
        values[positions] = values[positions - distances]
        return values

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment index, document ID and start offset of each segment occurrence."""
        doc_ids, starts = (self.rows[name].chunk(0) for name in ("doc_ids", "starts"))
        segment_idx = lengths_to_run_ids(doc_ids.value_lengths().to_numpy())
        return segment_idx, doc_ids.flatten().to_numpy(), starts.flatten().to_numpy()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's index into `places`, offset in its segment and block position."""
        segment_idx = self.places()[0]
        window_counts = self.lengths[segment_idx] - length + 1
        occurrence_idx = lengths_to_run_ids(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        return (
            occurrence_idx,
            window_offsets,
            self.starts[segment_idx][occurrence_idx] + window_offsets,
        )

    def earliest_documents(self) -> np.ndarray:
        segment_idx, doc_ids, _ = self.places()
        min_doc_ids = np.minimum.reduceat(
            doc_ids, np.flatnonzero(run_start_mask(segment_idx))
        )
        return np.repeat(min_doc_ids, self.lengths + 1)


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(mix64(left) + right.view(np.uint64))


def _sort_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal pairs, and the start index of each run."""
    hashes = _pair_hashes(left, right)
    order = np.argsort(hashes)
    is_run_start = run_start_mask(left[order], right[order])
    if (is_run_start != run_start_mask(hashes[order])).any():
        order = np.lexsort((right, left, hashes))
        is_run_start = run_start_mask(left[order], right[order])
    return order, np.flatnonzero(is_run_start)


def _reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, order: np.ndarray, run_starts: np.ndarray
):
    """Reduce `values` over each run of equal pairs and assign the result to every pair in it."""
    return _expand_run_values(
        ufunc.reduceat(values[order], run_starts), order, run_starts
    )


def _expand_run_values(
    run_values: np.ndarray, order: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    expanded = np.empty(len(order), run_values.dtype)
    expanded[order] = np.repeat(run_values, np.diff(run_starts, append=len(order)))
    return expanded


def _resolve_within_block(length: int, stretches: pa.Table) -> pa.Table:
    """Return duplicate spans found within a block, and unresolved spans with their `stretch` bytes.

    A substring that may occur in another block stays unresolved in this block's earliest document
    containing it, so its first occurrence is never lost.
    """
    block = _Block(_deduplicate_segments(stretches))
    segment_idx, doc_ids, starts = block.places()
    copy_counts = np.bincount(segment_idx)
    # Skip ranking for segments whose exact copies account for all their duplicates.
    min_doc_ids = _earliest_doc_in_block(
        length, block, block.rows["most"].to_numpy() > copy_counts
    )
    maybe_in_other_block = np.zeros(block.size, bool)
    window_starts = concat_ranges(block.starts, block.lengths - length + 1)
    maybe_in_other_block[window_starts] = may_occur_elsewhere(
        block.rows, copy_counts, length
    )

    occurrence_idx, window_offsets, positions = block.windows(length)
    is_duplicate = min_doc_ids[positions] < doc_ids[occurrence_idx]

    def build_spans(mask: np.ndarray, with_text: bool) -> pa.Table:
        span_occurrences, span_offsets, sizes = _merge_consecutive(
            length, occurrence_idx[mask], window_offsets[mask]
        )
        start = starts[span_occurrences] + span_offsets
        text = pa.nulls(len(span_occurrences), pa.binary())
        if with_text:
            data_offsets = (
                lengths_to_offsets(block.lengths)[segment_idx[span_occurrences]]
                + span_offsets
            )
            text = to_binary_array(
                block.data[concat_ranges(data_offsets, sizes)],
                lengths_to_offsets(sizes),
            )
        span_columns = {
            "doc_id": doc_ids[span_occurrences],
            "start": start,
            "end": start + sizes,
        }
        return pa.table({**span_columns, "stretch": text})

    return pa.concat_tables(
        [
            build_spans(is_duplicate, False),
            build_spans(maybe_in_other_block[positions] & ~is_duplicate, True),
        ]
    )


def _earliest_doc_in_block(
    length: int, block: _Block, is_active: np.ndarray
) -> np.ndarray:
    """Return the block's smallest `doc_id` containing the substring starting at each position."""
    lengths = prefix_lengths(length)
    min_doc_ids = block.earliest_documents()
    ranks = block.seed_ranks(lengths[0], is_active)
    for current_length, next_length in zip(lengths, lengths[1:]):
        positions, left, right = _active_pairs(ranks, next_length - current_length)
        order, run_starts = _sort_pairs(left, right)
        is_repeated = np.diff(run_starts, append=len(order)) > 1
        ranks = np.zeros(block.size, np.int64)
        ranks[positions] = _expand_run_values(
            (run_starts + 1) * is_repeated, order, run_starts
        )
    min_doc_ids[positions] = _reduce_over_runs(
        np.minimum, min_doc_ids[positions], order, run_starts
    )
    return min_doc_ids


def _active_pairs(
    ranks: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    positions = np.flatnonzero((ranks[:-offset] > 0) & (ranks[offset:] > 0)).astype(
        np.int32
    )
    return positions, ranks[positions], ranks[positions + offset]


def _emit_rank_pairs(
    exchange: Exchange,
    known: int,
    offset: int,
    is_first: bool,
    is_last: bool,
    block: _Block,
    answers: pa.Table,
) -> pa.Table:
    """Pair each active rank with the rank at `offset`, sending each distinct pair once per block.

    The payload is the pair's smallest `doc_id` in the final round. In earlier rounds it is a flag
    for whether the pair repeats within the block.
    """
    ranks = block.seed_ranks(known) if is_first else block.answered(answers, 0)
    positions, left, right = _active_pairs(ranks, offset)
    runs = _sort_pairs(left, right)
    first_positions = _reduce_over_runs(np.minimum, positions, *runs)
    if is_last:
        payloads = _reduce_over_runs(
            np.minimum, block.earliest_documents()[positions], *runs
        )
    else:
        payloads = _reduce_over_runs(np.logical_or, positions > first_positions, *runs)

    destinations = exchange.address_of(_pair_hashes(left, right))
    is_duplicate = positions > first_positions
    destinations[is_duplicate], left[is_duplicate], payloads[is_duplicate] = (
        block.number,
        _SAME_AS_EARLIER,
        0,
    )
    right[is_duplicate] = (positions - first_positions)[is_duplicate]
    senders = np.broadcast_to(block.number, len(positions))
    return exchange.send(
        block.number, destinations, positions, left, right, payloads, senders
    )


def _rank_pairs(
    exchange: Exchange, is_last: bool, group: int, parcels: pa.Table
) -> pa.Table:
    """Send back new ranks for repeated pairs or, in the final round, each pair's smallest `doc_id`."""
    positions, left, right, payloads, senders = unpack_messages(parcels, 5)
    order, run_starts = _sort_pairs(left, right)
    distances = np.where(left == _SAME_AS_EARLIER, right, 0)
    if is_last:
        responses = _reduce_over_runs(np.minimum, payloads, order, run_starts)
        active = slice(None)
    else:
        responses = _expand_run_values(
            (group << 32) + 1 + np.arange(len(run_starts)), order, run_starts
        )
        active = (_reduce_over_runs(np.add, payloads + 1, order, run_starts) > 1) | (
            distances > 0
        )
    responses[distances > 0] = 0
    return exchange.send(
        group, senders[active], positions[active], distances[active], responses[active]
    )


def _resolve_spans(length: int, block: _Block, answers: pa.Table) -> pa.Table:
    """Return a block's duplicate spans from the final round's responses.

    A substring discarded as unique occurs only in copies of its own segment, so it defaults to
    that segment's smallest `doc_id`.
    """
    min_doc_ids = block.answered(answers, block.earliest_documents())
    _, doc_ids, starts = block.places()
    occurrence_idx, window_offsets, positions = block.windows(length)
    is_duplicate = min_doc_ids[positions] < doc_ids[occurrence_idx]
    span_occurrences, span_offsets, sizes = _merge_consecutive(
        length, occurrence_idx[is_duplicate], window_offsets[is_duplicate]
    )
    start = starts[span_occurrences] + span_offsets
    return pa.table(
        {"doc_id": doc_ids[span_occurrences], "start": start, "end": start + sizes}
    )


def _merge_consecutive(
    length: int, occurrence_idx: np.ndarray, window_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the occurrence index, start offset and size of each run of consecutive windows."""
    run_starts = np.flatnonzero(
        run_start_mask(occurrence_idx, window_offsets - np.arange(len(window_offsets)))
    )
    return (
        occurrence_idx[run_starts],
        window_offsets[run_starts],
        np.diff(run_starts, append=len(window_offsets)) + length - 1,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans and remove them from its text."""
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        doc_idx = lengths_to_run_ids(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        flat_spans = batch["spans"].flatten()
        starts, ends = (
            flat_spans.field(name).to_numpy() + offsets[doc_idx]
            for name in ("start", "end")
        )
        is_new_span = run_start_mask(doc_idx)
        is_new_span[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
        doc_idx, starts = doc_idx[is_new_span], starts[is_new_span]
        ends = np.maximum.reduceat(ends, np.flatnonzero(is_new_span))

        boundaries = np.column_stack([starts, ends]).ravel()
        sizes = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        removed_bytes = np.bincount(doc_idx, ends - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(
                    spans, np.bincount(doc_idx, minlength=len(batch))
                ),
                "kept": to_binary_array(
                    data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
                ),
            }
        )
