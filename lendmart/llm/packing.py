"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are split into segments no longer than a sequence, and the segments are hash-partitioned
into groups of a few million tokens. Each group is packed independently, which bounds how much data
a task holds at once.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    split_batches,
)
from lendmart.llm.corpus import total_text_bytes, select_texts
from lendmart.llm.subwords import SharedTokenizer

GROUP_BYTES = 8 << 20
ID_BYTES = 4

_SEGMENT_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `input_ids` and `pieces`.

    Each document is encoded as its subword ids followed by `end_id`; a null or empty document is
    just `end_id`. `input_ids` holds little-endian uint32 ids, padded to `length` unless the token
    count is a power of two. Each entry in `pieces` describes a segment: `length` tokens from
    position `start` in a document, stored at `offset` in the sequence. Segments of equal length
    are ordered by `doc_id` and `start`, so the result does not depend on the partitioning.
    Sequence ids may have gaps. Other malformed rows are handled by the package-wide rules.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = select_texts(docs)
    num_groups = max(1, ceil(total_text_bytes(texts) / group_bytes))
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    id_dtype = np.min_scalar_type(max(tokenizer.size, end_id))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, token_counts = tokenizer.encode(batch["text"])
            token_ids = np.insert(
                token_ids.astype(id_dtype), np.cumsum(token_counts), end_id
            )
            yield _pieces(
                batch["doc_id"].to_numpy(), token_ids, token_counts + 1, length
            )

    def pack_group(key: tuple, segments: pa.Table) -> pa.Table:
        sequences = _build_sequences(segments, id_dtype, length, pad_id)
        sequence_ids = np.arange(len(sequences)) * num_groups + key[0].as_py()
        return sequences.add_column(0, "sequence_id", pa.array(sequence_ids))

    group_id = F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(num_groups))
    segments = texts.mapInArrow(tokenize_and_split, _SEGMENT_SCHEMA).withColumn(
        "group", group_id
    )
    return segments.groupBy("group").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with a CRC32 of the token ids stored at its offset."""
    segments = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    token_ids = F.substring(
        "input_ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin it fits in and return the bin indices.

    Uses a tournament tree: each leaf holds a bin's remaining capacity and each internal node the
    maximum of its children, so a single root-to-leaf traversal finds the bin.
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bins.append(node - num_leaves)
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins


def _pieces(
    doc_ids: np.ndarray, token_ids: np.ndarray, token_counts: np.ndarray, length: int
) -> pa.RecordBatch:
    segments_per_doc = -(-token_counts // length)
    doc_idx = lengths_to_run_ids(segments_per_doc)
    start = concat_ranges(0, segments_per_doc) * length
    offsets = np.append(
        lengths_to_offsets(token_counts)[doc_idx] + start, len(token_ids)
    )
    columns = [
        doc_ids[doc_idx],
        start,
        token_counts[doc_idx],
        to_binary_array(token_ids, offsets),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "doc_tokens", "ids"])


def _build_sequences(
    segments: pa.Table, id_dtype: np.dtype, length: int, pad_id: int
) -> pa.Table:
    doc_id, start, doc_tokens = (
        segments[c].to_numpy() for c in ("doc_id", "start", "doc_tokens")
    )
    data, source_offsets = flatten_bytes(segments["ids"])
    token_ids = data.view(id_dtype)
    source_offsets = source_offsets // id_dtype.itemsize
    sizes = np.diff(source_offsets)

    longest_first = np.lexsort((start, doc_id, -sizes))
    bins = np.array(first_fit(sizes[longest_first].tolist(), length))
    order = longest_first[np.argsort(bins, kind="stable")]
    bins = np.sort(bins)
    sizes = sizes[order]

    n_tokens = np.bincount(bins, sizes).astype(np.int64)
    offset = lengths_to_offsets(sizes)[:-1] - lengths_to_offsets(n_tokens)[bins]
    sequence_offsets = lengths_to_offsets(
        np.where(n_tokens & (n_tokens - 1), length, n_tokens)
    )
    packed = np.full(sequence_offsets[-1], pad_id, "<u4")
    for source, target, size in zip(
        source_offsets[order], sequence_offsets[bins] + offset, sizes
    ):
        packed[target : target + size] = token_ids[source : source + size]

    segment_metadata = pa.StructArray.from_arrays(
        [doc_id[order], start[order], sizes, doc_tokens[order], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.table(
        {
            "n_tokens": n_tokens,
            "input_ids": to_binary_array(packed, sequence_offsets),
            "pieces": to_list_array(segment_metadata, np.bincount(bins)),
        }
    )
