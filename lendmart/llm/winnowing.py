"""Winnowing prefilter that finds text segments which may contain a duplicate substring.

Each window is fingerprinted by the minimum hash of its shorter substrings. Equal windows have equal
fingerprints, so a window whose fingerprint is unique in the corpus occurs in no other document.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendmart.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
)
from lendmart.llm.corpus import total_text_bytes
from lendmart.llm.exchange import GlobalCounts, map_with_global_counts

_WINDOWS_PER_BATCH = 1 << 15
# Content-defined chunking: split before one in this many fingerprints, so copies split identically.
_FINGERPRINTS_PER_SEGMENT = 32
_MAX_WINDOWS = 1 << 13
_SEGMENTS_PER_CLUSTER = 128
# Fingerprint bits beyond those needed to index the corpus. More would only increase the shuffle
# size, since a collision just lets a little more text through the filter.
_SPARE_BITS = 6
# Counts are stored in one byte and saturate at this value.
_SATURATED_COUNT = 255

# The golden ratio as an odd 64-bit multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _FingerprintRuns(NamedTuple):
    """Runs of consecutive windows within a document that share a fingerprint."""

    doc: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    fingerprints: np.ndarray


def find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose windows of `length` bytes may be duplicated.

    `stretch` holds the segment, found at `start` in `doc_id`. `most` is an upper bound on the
    document frequency of any of its windows, and `counts` has one byte per fingerprint. Similar
    segments tend to share the cluster key `family`, which is salted to split large clusters.
    """
    total_bytes = total_text_bytes(texts)
    bits = min(64, total_bytes.bit_length() + _SPARE_BITS)

    def count_fingerprints(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        runs = _find_fingerprint_runs(*flatten_bytes(block["text"]), length)
        return np.unique(
            _truncate_fingerprints(runs.fingerprints, bits), return_counts=True
        )

    schema = (
        "doc_id long, start long, family long, most long, counts binary, stretch binary"
    )
    return map_with_global_counts(
        texts,
        count_fingerprints,
        partial(_build_segments, length, bits),
        schema,
        least=2,
        size=total_bytes,
    )


def may_occur_elsewhere(
    segments: pa.Table, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of windows whose fingerprint may occur outside these copies of `segments`."""
    runs = _find_fingerprint_runs(*flatten_bytes(segments["stretch"]), length)
    global_counts, _ = flatten_bytes(segments["counts"])
    _, inverse = np.unique(runs.fingerprints, return_inverse=True)
    local_counts = np.bincount(inverse, copy_counts[runs.doc])[inverse]
    return np.repeat(
        (global_counts > local_counts) | (global_counts == _SATURATED_COUNT),
        runs.windows,
    )


def _truncate_fingerprints(fingerprints: np.ndarray, bits: int) -> np.ndarray:
    return fingerprints >> np.uint64(64 - bits) << np.uint64(64 - bits)


def _find_fingerprint_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _FingerprintRuns:
    is_doc_start = np.zeros(len(data) + 1, bool)
    is_doc_start[offsets] = True
    starts = [np.zeros(0, np.int64)]
    min_hashes = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = _window_min_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1], length
        )
        run_starts = np.flatnonzero(
            run_start_mask(hashes)
            | is_doc_start[batch_start : batch_start + len(hashes)]
        )
        starts.append(batch_start + run_starts)
        min_hashes.append(hashes[run_starts])
    starts = np.concatenate(starts)
    min_hashes = np.concatenate(min_hashes)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    run_starts = run_start_mask(doc_idx, min_hashes)
    doc_idx = doc_idx[run_starts]
    starts = starts[run_starts]
    min_hashes = min_hashes[run_starts]
    window_counts = (
        np.minimum(np.append(starts, len(data))[1:], offsets[doc_idx + 1] - length + 1)
        - starts
    )
    # Split long runs, since periodic text can keep the same fingerprint indefinitely.
    num_chunks = np.maximum(-(-window_counts // _MAX_WINDOWS), 0)
    run_idx = lengths_to_run_ids(num_chunks)
    chunk_offsets = concat_ranges(0, num_chunks) * _MAX_WINDOWS
    window_counts = np.minimum(window_counts[run_idx] - chunk_offsets, _MAX_WINDOWS)
    return _FingerprintRuns(
        doc_idx[run_idx],
        starts[run_idx] + chunk_offsets,
        window_counts,
        mix64(min_hashes[run_idx]),
    )


def _window_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, with n about two thirds of the window length."""
    ngram_size = max(1, length * 2 // 3 // 8) * 8 if length >= 8 else length
    packed = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)
    packed = packed & np.uint64((1 << 8 * min(ngram_size, 8)) - 1)
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= packed[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ngrams_covered = 1
    while step := min(ngrams_covered, length - ngram_size + 1 - ngrams_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        ngrams_covered += step
    return hashes


def _build_segments(
    length: int, bits: int, block: pa.Table, totals: GlobalCounts
) -> pa.Table:
    data, offsets = flatten_bytes(block["text"])
    runs = _find_fingerprint_runs(data, offsets, length)
    distinct_fingerprints, inverse = np.unique(
        _truncate_fingerprints(runs.fingerprints, bits), return_inverse=True
    )
    frequencies = totals.of(distinct_fingerprints, 1)
    counts = frequencies[inverse]
    runs, counts = (
        _FingerprintRuns(*(column[counts > 1] for column in runs)),
        counts[counts > 1],
    )

    boundaries = run_start_mask(runs.starts - lengths_to_offsets(runs.windows)[:-1])
    boundaries |= runs.fingerprints % _FINGERPRINTS_PER_SEGMENT == 0
    boundaries |= run_start_mask(
        (runs.starts - np.maximum.accumulate(runs.starts * boundaries)) // _MAX_WINDOWS
    )
    boundaries = np.flatnonzero(boundaries)
    doc_idx = runs.doc[boundaries]
    starts = runs.starts[boundaries]
    sizes = np.add.reduceat(runs.windows, boundaries) + length - 1

    doc_ids = block["doc_id"].to_numpy()[doc_idx]
    starts_in_doc = starts - offsets[doc_idx]
    cluster_keys = np.minimum.reduceat(runs.fingerprints, boundaries)
    cluster_sizes = frequencies[
        np.searchsorted(
            distinct_fingerprints, _truncate_fingerprints(cluster_keys, bits)
        )
    ]
    num_salts = cluster_sizes // _SEGMENTS_PER_CLUSTER + 1
    cluster_keys += mix64(doc_ids ^ starts_in_doc << 32) % num_salts.astype(np.uint64)
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts_in_doc,
            "family": mix64(cluster_keys).view(np.int64),
            "most": np.maximum.reduceat(counts, boundaries),
            "counts": to_binary_array(
                np.minimum(counts, _SATURATED_COUNT).astype(np.uint8),
                np.append(boundaries, len(counts)),
            ),
            "stretch": to_binary_array(
                data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            ),
        }
    )
