import random
import re

import numpy as np
import pytest

from lendmart.llm import suffix_dedup
from lendmart.llm.suffix_dedup import prefix_lengths, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_near_duplicates,
    random_words,
)


def brute_force(texts: dict[int, str | None], min_length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return results


def assert_matches_brute_force(spark, texts: list[str | None], min_length: int) -> None:
    texts_by_id = {(index - 5) * 2**40: text for index, text in enumerate(texts)}
    rows = collect_by_id(remove_repeats(make_documents(spark, texts_by_id), min_length))
    actual = {
        i: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for i, row in rows.items()
    }
    assert actual == brute_force(texts_by_id, min_length)


def test_prefix_lengths_double_up_to_threshold():
    assert prefix_lengths(50) == [7, 13, 25, 50]
    assert prefix_lengths(3) == [2, 3]


def test_matches_brute_force_on_duplicates_substrings_and_edge_cases(spark):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh", k=120))
    long_text = " ".join(random_words(rng, 60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        passage[:30],
        passage[30:60],
        passage,
        f"<{passage[:49]}>",
        f"<{passage[10:60]}>",
        passage[60:110] + passage[:50],
        passage[::-1] * 3,
        "a" * 30_000,
        "ab" * 500,
        "a" * 50 + "ba" * 40,
        long_text,
        long_text[1000:200_000] + "!" + long_text[:999],
        *generate_near_duplicates(3, [12, 40, 300], copies=12, edit_rate=0.05),
        *[f"{i} {passage} {i}" for i in range(300)],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 50)


@pytest.mark.parametrize("length", [5, 16])
def test_matches_brute_force_with_small_blocks_and_relayed_shuffle(
    spark, monkeypatch, length
):
    monkeypatch.setattr("lendmart.llm.suffix_dedup.BLOCK_POSITIONS", 500)
    monkeypatch.setattr("lendmart.llm.exchange.BATCH_BYTES", 1500)
    monkeypatch.setattr("lendmart.llm.exchange.DIRECT_ADDRESSES", 4)
    rng = random.Random(length)
    alphabet = "ab" if length > 8 else "abcdefg"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(80)]
    assert_matches_brute_force(spark, texts, length)


def test_text_resolved_within_one_block_skips_cross_block_ranking(spark, monkeypatch):
    original_spans_across_blocks = suffix_dedup._spans_across_blocks
    input_counts = []

    def spans_across_blocks_spy(segments_df, *args):
        input_counts.append(segments_df.count())
        return original_spans_across_blocks(segments_df, *args)

    monkeypatch.setattr(suffix_dedup, "_spans_across_blocks", spans_across_blocks_spy)
    assert_matches_brute_force(
        spark, generate_near_duplicates(4, [40, 300], copies=8, edit_rate=0.05), 50
    )
    assert input_counts[0] <= 2


def test_handles_fingerprint_collisions_and_groups_spanning_blocks(spark, monkeypatch):
    monkeypatch.setattr("lendmart.llm.suffix_dedup.BLOCK_POSITIONS", 4000)
    monkeypatch.setattr("lendmart.llm.winnowing._SPARE_BITS", -5)
    passage = "".join(random.Random(5).choices("abcdefgh", k=120))
    texts = [
        *generate_near_duplicates(5, [40, 300], copies=8, edit_rate=0.05),
        *[f"{i} {passage[i % 9 :]} {i}" for i in range(600)],
    ]
    assert_matches_brute_force(spark, texts, 50)


def test_hash_collisions_do_not_merge_distinct_pairs(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_pair_hashes", lambda left, right: left % 2)
    left, right = np.random.default_rng(0).integers(0, 4, (2, 200))
    order, group_starts = suffix_dedup._sort_pairs(left, right)
    assert len(group_starts) == len(set(zip(left, right)))
    assert sorted(order) == list(range(200))
