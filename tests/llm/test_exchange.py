from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm.exchange import pack_messages, unpack_messages, map_with_global_counts
from lendmart.llm.words import tokenize_on_whitespace
from tests.llm import support

longs = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.tuples(st.integers(0, 70_000), longs, longs)))
@settings(deadline=None)
def test_pack_and_unpack_messages_round_trip(records):
    messages = pack_messages(*np.array(records, np.int64).reshape(-1, 3).T)
    unpacked = [
        (address, *record)
        for row, address in enumerate(messages["address"].to_pylist())
        for record in unpack_messages(messages.slice(row, 1), 2).T.tolist()
    ]
    assert sorted(unpacked) == sorted(records)


@given(st.lists(st.text("aB é\t\n\x0b\x1c ")))
@settings(deadline=None)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    words = tokenize_on_whitespace(pa.array(texts, pa.string()))
    expected = [support.plain_words(text) for text in texts]
    assert words.per_text.tolist() == [len(tokens) for tokens in expected]
    assert words.vocabulary.cast(pa.binary()).take(words.codes).to_pylist() == sum(
        expected, []
    )


@pytest.mark.parametrize("direct_addresses", [2048, 2])
def test_every_block_receives_global_word_counts(spark, monkeypatch, direct_addresses):
    monkeypatch.setattr("lendmart.llm.exchange.BATCH_BYTES", 1000)
    monkeypatch.setattr("lendmart.llm.exchange.DIRECT_ADDRESSES", direct_addresses)
    texts = support.generate_near_duplicates(1, [20, 40, 60], copies=15, edit_rate=0.3)

    def count_words(block):
        hashes, codes = tokenize_on_whitespace(block["text"]).by_hash()
        return hashes, np.bincount(codes)

    def attach_global_counts(block, totals):
        words = tokenize_on_whitespace(block["text"])
        order = np.argsort(words.hashes())
        counts = totals.of(words.hashes()[order], 0)
        owned = np.where(order == 0, totals.owned, 0)
        return pa.table(
            {"word": words.vocabulary.take(order), "n": counts, "own": owned}
        )

    docs = support.make_documents(spark, texts)
    rows = map_with_global_counts(
        docs,
        count_words,
        attach_global_counts,
        "word string, n long, own long",
        least=1,
    ).collect()
    expected = Counter(" ".join(texts).split())
    assert {(row.word, row.n) for row in rows} == set(expected.items())
    assert sum(row.own for row in rows) == len(expected)
