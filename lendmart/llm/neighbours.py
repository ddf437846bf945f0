"""Top-k nearest neighbours by inner product, as a block matrix join on quantised vectors.

Queries and candidates are packed into blocks, and each (query block, candidate block) pair forms
a tile. The product of their int8 codes gives a lower and an upper bound for every score. Only the
pairs that could be in a query's top k are scored exactly, and the per-tile results are merged with
heaps. The bounds always hold, so pruning never drops a true neighbour.
"""

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import to_list_array, lengths_to_run_ids, concat_ranges
from lendmart.llm.corpus import deduplicate_by_key

# Target number of vector components per block, e.g. 4,096 vectors of dimension 64.
BLOCK_VALUES = 1 << 18

_SCORES_PER_BATCH = 1 << 19
_MAX_QUANTISED_VALUE = 127
_BLOCK_SCHEMA = (
    "block long, ids binary, codes binary, scales binary, errors binary, norms binary, "
    "originals binary"
)
_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


class _QuantisedBlock(NamedTuple):
    """Vectors approximated as `scales * codes`; `errors` bounds the L2 quantisation error."""

    ids: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray
    originals: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties are broken by the
    smaller id. A row is dropped if its id is null, or its vector is null, empty, zero, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded. A query without candidates produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, num_query_blocks = _build_blocks(queries, block_values)
    candidate_blocks, num_candidate_blocks = _build_blocks(candidates, block_values)

    def replicate_blocks(
        blocks: DataFrame, block_col: str, replica_col: str, num_replicas: int
    ):
        replica_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))
        )
        return (
            blocks.withColumnRenamed("block", block_col)
            .withColumn(replica_col, replica_id)
            .groupBy("row", "col")
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _build_top_k_table([], [], [], [])
        return _search_tile(
            _unpack_block(left), _unpack_block(right), k, exclude_own_id
        )

    tiles = replicate_blocks(query_blocks, "row", "col", num_candidate_blocks).cogroup(
        replicate_blocks(candidate_blocks, "col", "row", num_query_blocks)
    )
    tile_top_k = tiles.applyInArrow(search, _TOP_K_SCHEMA).repartition("query_id")
    top_k = tile_top_k.sortWithinPartitions("query_id").mapInArrow(
        lambda b: _merge_top_k(b, k), _TOP_K_SCHEMA
    )
    ranked = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
    return ranked.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.vec_ids").alias("vec_id"),
        F.col("col.scores").alias("score"),
    )


def _build_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Hash-partition valid vectors into blocks; return one row per block and the block count."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).filter(is_finite & F.exists("embedding", lambda x: x != 0))
    valid_df = deduplicate_by_key(valid_df, "vec_id", "embedding")
    num_vectors, max_dim = valid_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_blocks = max(1, ceil(num_vectors * (max_dim or 0) / block_values))
    bucketed_df = valid_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    return (
        bucketed_df.groupBy("block").applyInArrow(_quantise_block, _BLOCK_SCHEMA),
        num_blocks,
    )


def _quantise_block(rows: pa.Table) -> pa.Table:
    vectors = rows["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    padded = np.zeros((len(rows), lengths.max()))
    padded[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = values
    scales = np.maximum(
        np.abs(padded).max(axis=1) / _MAX_QUANTISED_VALUE, np.finfo(float).tiny
    )
    scaled = padded / scales[:, None]
    codes = np.rint(scaled)
    norms = scales * np.linalg.norm(scaled, axis=1)
    # The last term allows for floating-point rounding in the bounds and the exact scores.
    errors = scales * np.linalg.norm(scaled - codes, axis=1) + 1e-10 * norms
    originals = padded.astype(np.float32) if values.dtype == np.float32 else padded
    ids = rows["vec_id"].to_numpy()
    block = _QuantisedBlock(
        ids, codes.astype(np.int8), scales, errors, norms, originals
    )
    packed = {name: [array.tobytes()] for name, array in block._asdict().items()}
    return pa.table({"block": rows["block"][:1], **packed})


def _unpack_block(row: pa.Table) -> _QuantisedBlock:
    buffers = {name: row[name][0].as_py() for name in _QuantisedBlock._fields}
    ids = np.frombuffer(buffers["ids"], np.int64)
    original_dtype = f"f{len(buffers['originals']) // len(buffers['codes'])}"
    return _QuantisedBlock(
        ids,
        np.frombuffer(buffers["codes"], np.int8).reshape(len(ids), -1),
        *(np.frombuffer(buffers[name]) for name in ("scales", "errors", "norms")),
        np.frombuffer(buffers["originals"], original_dtype).reshape(len(ids), -1),
    )


def _search_tile(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int, exclude_own_id: bool
) -> pa.Table:
    batch_size = max(1, _SCORES_PER_BATCH // len(candidates.ids))
    tables = []
    for start in range(0, len(queries.ids), batch_size):
        batch = _QuantisedBlock(
            *(array[start : start + batch_size] for array in queries)
        )
        query_idx, candidate_idx = _prune_candidates(
            batch, candidates, k, exclude_own_id
        )
        # Sum one component at a time so that equal vectors get identical scores in every tile.
        scores = np.zeros(len(query_idx))
        for left, right in zip(batch.originals.T, candidates.originals.T):
            scores += left.astype(float)[query_idx] * right.astype(float)[candidate_idx]
        counts = np.bincount(query_idx, minlength=len(batch.ids))
        top_k = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))[
            concat_ranges(0, counts) < k
        ]
        tables.append(
            _build_top_k_table(
                batch.ids,
                np.minimum(counts, k),
                candidates.ids[candidate_idx[top_k]],
                scores[top_k],
            )
        )
    return pa.concat_tables(tables)


def _prune_candidates(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int, exclude_own_id: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound is at least the query's k-th largest lower bound."""
    dim = min(queries.codes.shape[1], candidates.codes.shape[1])
    # BLAS has no int8 matmul, so use a float type that represents these integers exactly.
    matmul_dtype = np.float32 if dim * _MAX_QUANTISED_VALUE**2 < 2**24 else np.float64
    left, right = (
        block.codes[:, :dim].astype(matmul_dtype) for block in (queries, candidates)
    )
    estimate = (left @ right.T) * np.outer(queries.scales, candidates.scales)
    margin = np.outer(queries.norms + queries.errors, candidates.errors)
    margin += np.outer(queries.errors, candidates.norms)
    is_eligible = (queries.ids[:, None] != candidates.ids) | (not exclude_own_id)
    lower_bounds = np.where(is_eligible, estimate - margin, -np.inf)
    kth = max(len(candidates.ids) - k, 0)
    threshold = np.partition(lower_bounds, kth, axis=1)[:, kth, None]
    return np.nonzero(is_eligible & ~(estimate + margin < threshold))


def _build_top_k_table(query_ids, counts, vec_ids, scores) -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_ids": to_list_array(pa.array(vec_ids, pa.int64()), counts),
            "scores": to_list_array(pa.array(scores, pa.float64()), counts),
        }
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-tile results with a size-`k` heap. Each query's rows must be contiguous."""

    def merge_by_query() -> Iterator[tuple[int, list]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for query_id, tile_results in groupby(rows, itemgetter(0)):
            heap = []
            for _, vec_ids, scores in tile_results:
                for vec_id, score in zip(vec_ids, scores):
                    push = heapq.heappush if len(heap) < k else heapq.heappushpop
                    push(heap, (score, -vec_id))
            yield query_id, sorted(heap, reverse=True)

    results = merge_by_query()
    while chunk := dict(islice(results, 1024)):
        pairs = [pair for top_k in chunk.values() for pair in top_k]
        counts = [len(top_k) for top_k in chunk.values()]
        vec_ids, scores = [-pair[1] for pair in pairs], [pair[0] for pair in pairs]
        yield from _build_top_k_table(list(chunk), counts, vec_ids, scores).to_batches()
