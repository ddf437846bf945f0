import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm.jaccard_join import near_duplicate_groups, compute_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_near_duplicates,
    plain_words,
)


def brute_force(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = [
        {
            tuple(tokens[pos : pos + shingle_size])
            for pos in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in map(plain_words, texts)
    ]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return {
        i: (len(shingles), component_ids[i]) for i, shingles in enumerate(shingle_sets)
    }


@pytest.mark.parametrize(
    "words, percent, class_limits",
    [(3, 90, (64, 16384)), (5, 80, (3, 12)), (1, 50, (2, 6))],
)
def test_groups_match_brute_force(spark, monkeypatch, words, percent, class_limits):
    monkeypatch.setattr("lendmart.llm.jaccard_join.CLASS_LIMITS", class_limits)
    monkeypatch.setattr("lendmart.llm.jaccard_join.DOCUMENTS_PER_SALT", 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(
            words, [2, 6, 14, 33, 66, 130, 260], copies=25, edit_rate=0.04
        ),
        *generate_near_duplicates(0, [30_000], copies=3, edit_rate=0.02),
        "x\tY",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(
        near_duplicate_groups(make_documents(spark, texts), words, percent)
    )
    assert {i: tuple(row)[1:] for i, row in rows.items()} == brute_force(
        texts, words, percent
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark, as_if_large):
    words = [f"w{number}" for number in range(100)]
    texts = [" ".join(words[:count]) for count in (72, 81, 100, 90)]
    rows = collect_by_id(
        near_duplicate_groups(make_documents(spark, texts), words=1, percent=90)
    )
    assert [rows[i].component_id for i in range(4)] == [0, 1, 1, 1]


@given(
    st.integers(0, 10**6), st.integers(1, 300), st.sampled_from([30, 50, 80, 90, 100])
)
@settings(deadline=None, max_examples=300)
def test_similar_sets_share_a_signature_that_upper_bounds_overlap(
    seed, overlap, percent
):
    rng = random.Random(seed)
    union = [rng.getrandbits(62) for _ in range(overlap * 100 // percent)]
    frequency = {token: rng.choice([2, 100, 200, 20_000]) for token in union}
    frequency |= {token: rng.choice([1, 2, 65]) for token in union[overlap:]}
    split_index = rng.randint(overlap, len(union))
    left, right = (
        compute_signatures(
            np.array(tokens), np.array([frequency[token] for token in tokens]), percent
        )
        for tokens in (
            sorted(union[:split_index]),
            sorted(union[:overlap] + union[split_index:]),
        )
    )
    assert (
        max(
            min(left[signature], right[signature])
            for signature in left.keys() & right.keys()
        )
        >= overlap
    )
