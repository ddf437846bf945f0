import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendmart.llm.packing import first_fit, pack_sequences, explode_segments
from lendmart.llm.subwords import SubwordEncoder, default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    count_python_calls,
    random_words,
)

FRAGMENTS = [
    *"a Z 7 , ' 's 're the é ß 文 😀 <|endoftext|> <| \x00".split(" "),
    *" \n\t\r\x0b\x1c\x85  　",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return SubwordEncoder(Tokenizer.from_file(path)), Tokenizer.from_file(path)


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(deadline=None, max_examples=400)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert counts.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("count", [20_000, 20_001])
def test_uncached_words_are_tokenized_in_batches(count):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encoder = SubwordEncoder(tokenizer)
    text = "".join(f" é{i}" for i in range(count))
    encoder.encode(pa.array(["some words that are known"]))
    assert count_python_calls(lambda: encoder.encode(pa.array([text]))) < count / 4
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(sizes):
    remaining_capacity = [20] * len(sizes)
    expected = []
    for size in sizes:
        expected.append(
            next(
                bin_index
                for bin_index, free in enumerate(remaining_capacity)
                if free >= size
            )
        )
        remaining_capacity[expected[-1]] -= size
    assert first_fit(sizes, 20) == expected


def test_packs_every_token_once_with_little_padding(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    lengths = [20_000, *(int(rng.expovariate(1 / 40)) for _ in range(600))]
    texts = [
        *EDGE_CASE_TEXTS,
        *["tie"] * 50,
        *(" ".join(random_words(rng, n)) for n in lengths),
    ]
    docs = make_documents(spark, texts)
    sequences_df = pack_sequences(docs, length=256, group_bytes=100_000)
    rows = sequences_df.collect()

    segments_by_doc = defaultdict(dict)
    expected_segments = set()
    for row in rows:
        ids = np.frombuffer(row.input_ids, "<u4")
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 256)
        assert not ids[row.n_tokens :].any()
        end_offsets = np.cumsum([segment.length for segment in row.pieces]).tolist()
        assert [*(segment.offset for segment in row.pieces), row.n_tokens] == [
            0,
            *end_offsets,
        ]
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            assert start not in segments_by_doc[doc_id]
            segments_by_doc[doc_id][start] = segment_tokens = ids[
                offset : offset + length
            ]
            checksum = zlib.crc32(segment_tokens.tobytes())
            expected_segments.add(
                (doc_id, start, length, checksum, doc_tokens, row.sequence_id, offset)
            )

    for doc_id, text in enumerate(texts):
        reassembled_ids = np.concatenate(
            [ids for _, ids in sorted(segments_by_doc[doc_id].items())]
        ).tolist()
        assert reassembled_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert (
        set(map(tuple, explode_segments(sequences_df).collect())) == expected_segments
    )
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.n_tokens for row in rows) > 0.98 * 256 * len(rows)
    repacked_df = pack_sequences(docs.repartition(5), length=256, group_bytes=100_000)
    assert sorted(repacked_df.collect()) == sorted(rows)


@pytest.mark.parametrize("text, stored", [("a b c", 4), ("a b", 2048)])
def test_power_of_two_length_is_not_padded(spark, text, stored):
    (row,) = pack_sequences(make_documents(spark, [text])).collect()
    assert len(row.input_ids) == 4 * stored
