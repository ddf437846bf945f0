import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendmart.llm.exact_dedup import split_into_chunks, find_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_near_duplicates,
    random_words,
)


def brute_force(texts: list[str | None]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return {
        doc_id: (
            min(members)[1],
            len(members),
            min(members)[1] == doc_id,
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, members in groups.items()
        for _, doc_id in members
    }


@pytest.mark.parametrize("colliding", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, as_if_large, colliding):
    if colliding:
        monkeypatch.setattr(
            "lendmart.llm.exact_dedup._digest", lambda chunk: F.xxhash64(chunk) % 2
        )
    texts = generate_near_duplicates(1, [2, 30, 2000, 50_000], copies=6, edit_rate=0)
    texts += [text.replace(" ", "\r\n") for text in texts[:10]]
    texts += [
        *EDGE_CASE_TEXTS,
        "xy",
        "Xy",
        "😀" * 9000,
        "😀 " * 9000,
        "😀" * 9001,
        *["hot"] * 100,
    ]
    rows = collect_by_id(find_copies(make_documents(spark, texts)))
    assert {i: tuple(row)[1:] for i, row in rows.items()} == brute_force(texts)


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = "".join(random_words(random.Random(0), 10_000))
    rows = (
        split_into_chunks(make_documents(spark, [text, "inserted" + text]))
        .orderBy("position")
        .collect()
    )
    original_chunks, shifted_chunks = (
        [row.chunk for row in rows if row.doc_id == i] for i in (0, 1)
    )
    assert "".join(original_chunks) == text
    assert (
        len(set(original_chunks) & set(shifted_chunks))
        > 0.8 * len(original_chunks)
        > 10
    )
