"""Tests for word hashing. All texts are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm.hashed_words import HashedWords
from tests.llm.support import plain_words

FRAGMENTS = [*"aB é\t\n\x0b\x1c\x00😀", "abcdefg", "ABCDEFGH"]


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
@settings(deadline=None, max_examples=300)
def test_hashes_match_iff_words_are_equal(texts):
    hashed = HashedWords(pa.array(["sliced off", *texts])[1:])
    words, hashes = hashed.coded()
    expected = [word for text in texts for word in plain_words(text)]
    assert words.per_text.tolist() == [len(plain_words(text)) for text in texts]
    assert words.vocabulary.cast(pa.binary()).take(words.codes).to_pylist() == expected
    assert hashes[words.codes].tolist() == hashed.hashes.tolist()
    assert len(hashes) == len(set(expected))


def test_hash_depends_on_byte_values_positions_and_length():
    words = {
        padding * prefix_len + char + padding * suffix_len
        for padding in "a\x00"
        for char in "ab\x00"
        for prefix_len in range(120)
        for suffix_len in range(120)
    }
    hashes = HashedWords(
        pa.array([" ".join(words), "\t\n".join(words)])
    ).hashes.tolist()
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)] == hashes[len(words) :]
