"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Uses prefix filtering: with shingles ordered by document frequency, similar documents must overlap
in their prefixes. A rare shingle is a signature by itself. Frequent ones form signatures only in
pairs or triples, for which the prefix is extended (Wang et al., "Local Similarity Search for
Unstructured Text", 2016). Candidate pairs that share a signature are then verified in full.

Shingles are represented by 64-bit hashes. For documents of a thousand words, the probability of a
hash collision within one compared pair is about one in 10^13.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import ScratchFolder
from lendmart.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
)
from lendmart.llm.corpus import select_texts, exclude_documents
from lendmart.llm.exchange import GlobalCounts, map_with_global_counts
from lendmart.llm.scratch import store
from lendmart.llm.words import tokenize_on_whitespace
from lendmart.operators.components import connected_components
from lendmart.operators.joins import choose_join_strategy, lookup_join, salted_join

# Document frequencies above which shingles are indexed in pairs and in triples, respectively.
CLASS_LIMITS = (64, 16384)
DOCUMENTS_PER_SALT = 1024

_PROFILE_SCHEMA = (
    "doc_id long, size long, digest binary, shared array<long>, "
    "signatures array<long>, reaches array<int>"
)


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the lowest ID in its component.

    Two documents are connected if their sets of `words`-word shingles have a Jaccard similarity of
    at least `percent`%. Texts are split on ASCII whitespace, with A to Z lowercased. A text with
    fewer words is a single shingle. Null, empty and blank texts have no shingles and match nothing.
    Other edge cases follow the package's conventions.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent from 1 to 100")

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, shingle_indices, _ = _build_shingle_sets(block["text"], words)
        return shingles, np.bincount(shingle_indices, minlength=len(shingles))

    profile_block = partial(_build_profiles, words, percent)
    with ScratchFolder(docs.sparkSession, "shingles") as scratch:
        profiles = store(
            map_with_global_counts(
                select_texts(docs),
                count_shingles,
                profile_block,
                _PROFILE_SCHEMA,
                least=2,
            ),
            scratch,
        )
        doc_nodes = store(_assign_representatives(profiles, scratch))
        duplicate_ids = doc_nodes.filter(F.col("doc_id") != F.col("node")).select(
            "doc_id"
        )
        distinct_profiles = lookup_join(
            profiles.dropna(subset="digest"), duplicate_ids, ["doc_id"], "left_anti"
        )
        roots = _find_components(distinct_profiles, percent, scratch)
    return lookup_join(doc_nodes, roots, ["node"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "node").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, words, percent)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, each text's indices into them, and each text's set size."""
    tokenized = tokenize_on_whitespace(texts)
    padded_lengths = tokenized.per_text + words - 1
    word_hashes = np.zeros(padded_lengths.sum() + words, np.uint64)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    word_hashes[concat_ranges(starts, tokenized.per_text)] = tokenized.hashes()[
        tokenized.codes
    ]
    shingle_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for offset in range(words):
        shingle_hashes = mix64(
            shingle_hashes + word_hashes[offset : offset + len(shingle_hashes)]
        )
    counts = np.maximum(tokenized.per_text - words + 1, tokenized.per_text > 0)
    shingles, codes = np.unique(
        shingle_hashes[concat_ranges(starts, counts)], return_inverse=True
    )
    pairs = np.sort(lengths_to_run_ids(counts) << 32 | codes)
    pairs = pairs[run_start_mask(pairs)]
    return shingles, pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(counts))


def _build_profiles(
    words: int, percent: int, block: pa.Table, totals: GlobalCounts
) -> pa.Table:
    """Build a profile per document. One with too few shared shingles to match gets only a size."""
    shingles, shingle_indices, sizes = _build_shingle_sets(block["text"], words)
    doc_freqs = totals.of(shingles, 1)[shingle_indices]
    tokens = shingles.view(np.int64)[shingle_indices]
    doc_indices = lengths_to_run_ids(sizes)
    offsets = lengths_to_offsets(sizes)
    num_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(sizes))
    is_candidate = (sizes > 0) & (100 * num_shared >= percent * sizes)

    digests = [None] * len(sizes)
    doc_signatures = [{}] * len(sizes)
    for index in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[index], offsets[index + 1])
        digests[index] = xxhash.xxh3_128_digest(tokens[doc_slice])
        doc_signatures[index] = compute_signatures(
            tokens[doc_slice], doc_freqs[doc_slice], percent
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(
                tokens[is_candidate[doc_indices] & (doc_freqs > 1)],
                num_shared * is_candidate,
            ),
            "signatures": pa.array(
                [list(signatures) for signatures in doc_signatures],
                pa.list_(pa.int64()),
            ),
            "reaches": pa.array(
                [list(signatures.values()) for signatures in doc_signatures],
                pa.list_(pa.int32()),
            ),
        }
    )


def compute_signatures(
    tokens: np.ndarray, doc_freqs: np.ndarray, percent: int
) -> dict[int, int]:
    """Map each signature of a sorted token set to its overlap upper bound (the `reaches` column).

    The bound applies to any set whose first common signature is this one. Frequent tokens are
    combined within hash buckets, and the bucket count depends on the size of the smaller set in a
    pair. Signatures are therefore generated for every size class a smaller matching set can have.
    """
    size = len(tokens)
    min_overlap = -(-len(tokens) * percent // 100)
    rarest_first = np.argsort(doc_freqs, kind="stable")[
        np.count_nonzero(doc_freqs == 1) :
    ]
    arities = np.searchsorted(CLASS_LIMITS, doc_freqs[rarest_first]) + 1
    slack_per_bucket = sum(range(len(CLASS_LIMITS) + 1))
    overlap_bounds = {}
    for size_class in range(min_overlap.bit_length(), size.bit_length() + 1):
        min_size = 1 << (size_class - 1)
        # Cap the bucket count so that the full set is always a sufficient prefix.
        max_buckets = (-(-min_size * percent // 100) - 1) // slack_per_bucket
        num_buckets = min(max(1, min_size * (100 - percent) // 100), max_buckets)
        token_arities = zip(
            tokens[rarest_first].tolist(),
            arities.tolist() if num_buckets else repeat(1),
        )
        for signature, max_overlap in _prefix_combinations(
            token_arities, max(num_buckets, 1), len(rarest_first), min_overlap
        ):
            overlap_bounds[signature] = max(
                max_overlap, overlap_bounds.get(signature, 0)
            )
    return overlap_bounds


def _prefix_combinations(
    token_arities: Iterable[tuple[int, int]],
    num_buckets: int,
    max_overlap: int,
    min_overlap: int,
) -> Iterator[tuple[int, int]]:
    """Yield prefix signatures and their bounds until a set sharing none cannot reach `min_overlap`."""
    buckets = defaultdict(list)
    for token, arity in token_arities:
        if max_overlap < min_overlap:
            return
        bucket_tokens = buckets[arity, token % num_buckets]
        for others in combinations(bucket_tokens, arity - 1):
            yield (token + sum(others)) % 2**63, max_overlap
        max_overlap -= len(bucket_tokens) >= arity - 1
        bucket_tokens.append(token)


def _assign_representatives(profiles: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each document's size and `node`, the lowest ID with an identical shingle set."""
    groups = profiles.dropna(subset="digest").groupBy("digest")
    groups = groups.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    groups = store(groups.filter("copies > 1").drop("copies"), scratch)
    doc_nodes = lookup_join(
        profiles.select("doc_id", "size", "digest"), groups, ["digest"], "left"
    )
    return doc_nodes.select(
        "doc_id", "size", F.coalesce("node", "doc_id").alias("node")
    )


def _find_components(
    profiles: DataFrame, percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each connected `node` and its `root`, avoiding all-pairs comparison within a cluster.

    The first pass compares each document with one leader of its signatures, which connects most of
    a cluster. The second verifies all pairs that share a signature but are in different components.
    """
    postings = store(_entries(profiles, scratch), scratch)
    shingle_sets = profiles.select("doc_id", "size", "shared")

    followers = postings.filter(F.col("own.doc_id") != F.col("leader.doc_id"))
    followers = followers.filter(
        _passes_candidate_filters(F.col("own"), F.col("leader"), percent)
    )
    leader_counts = followers.groupBy(
        "own.doc_id", F.col("leader.doc_id").alias("other_id")
    ).count()
    top_leader = F.max(F.struct("count", "other_id"))["other_id"].alias("other_id")
    leader_pairs = store(leader_counts.groupBy("doc_id").agg(top_leader), scratch)
    roots = connected_components(
        store(_verify_pairs(leader_pairs, shingle_sets, percent), scratch)
    )

    remaining_pairs = store(_cross_component_pairs(postings, roots, percent), scratch)
    if remaining_pairs.isEmpty():
        return roots
    return connected_components(
        roots.union(
            store(_verify_pairs(remaining_pairs, shingle_sets, percent), scratch)
        )
    )


def _entries(profiles: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Build an inverted index of shared signatures. Each one's leader has the lowest `size - reach`."""
    signatures = profiles.select(
        "doc_id", "size", F.inline(F.arrays_zip("signatures", "reaches"))
    )
    signatures = signatures.toDF("doc_id", "size", "signature", "reach")
    doc_struct = F.struct(
        (F.col("size") - F.col("reach")).alias("apart"), "doc_id", "size"
    )
    postings = signatures.select("signature", doc_struct.alias("own"))
    leaders = postings.groupBy("signature").agg(
        F.min("own").alias("leader"), F.count("*").alias("members")
    )
    return salted_join(
        postings, store(leaders.filter("members > 1"), scratch), ["signature"]
    )


def _cross_component_pairs(
    postings: DataFrame, roots: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs across components. At least one side is outside its leader's component."""
    join = choose_join_strategy(roots)
    for role in ("own", "leader"):
        postings = join(
            postings.withColumn("node", F.col(f"{role}.doc_id")),
            roots,
            ["node"],
            "left",
        )
        postings = postings.withColumn(f"{role}_root", F.coalesce("root", "node")).drop(
            "root"
        )
    num_salts = F.ceil(F.col("members") / DOCUMENTS_PER_SALT)
    unmerged_postings = postings.filter(
        F.col("own_root") != F.col("leader_root")
    ).select(
        "signature",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        F.col("own").alias("stray"),
        F.col("own_root").alias("stray_root"),
    )
    salted_postings = postings.withColumn(
        "salt", F.pmod(F.xxhash64("own.doc_id"), num_salts)
    )
    pairs = unmerged_postings.join(salted_postings, ["signature", "salt"]).filter(
        (F.col("stray_root") != F.col("own_root"))
        & _passes_candidate_filters(F.col("stray"), F.col("own"), percent)
    )
    id_cols = ("stray.doc_id", "own.doc_id")
    pairs = pairs.select(
        F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other_id")
    )
    return pairs.distinct()


def _meets_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    return 100 * overlap.cast("long") >= percent * (total_size - overlap)


def _passes_candidate_filters(left: Column, right: Column, percent: int) -> Column:
    """Return whether a candidate pair passes the length and positional filters."""
    max_overlap = F.least(left["size"] - left["apart"], right["size"] - right["apart"])
    return _meets_threshold(max_overlap, left["size"] + right["size"], percent)


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    other_sets = shingle_sets.toDF("other_id", "other_size", "other_shared")
    pairs_with_sets = salted_join(pairs, other_sets, ["other_id"]).join(
        shingle_sets, "doc_id"
    )
    overlap = F.size(F.array_intersect("shared", "other_shared"))
    matches = pairs_with_sets.filter(
        _meets_threshold(overlap, F.col("size") + F.col("other_size"), percent)
    )
    return matches.select("doc_id", "other_id")
