"""Vectorized word tokenization for batches of texts, with no per-token Python overhead."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendmart.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """The concatenated tokens of a batch, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each vocabulary entry."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct hashes and each token's index into them."""
        hashes, inverse = np.unique(self.hashes(), return_inverse=True)
        return hashes, inverse[self.codes]


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def tokenize_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return split_words(data, offsets, ~is_white_space(data))


def word_start_mask(offsets: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word. Words never cross text boundaries."""
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    return in_word & ~prev_in_word[:-1]


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    is_standalone: np.ndarray | bool = False,
) -> TokenizedTexts:
    """Split into one token per run of `in_word` bytes and one per `is_standalone` byte."""
    is_token_start = word_start_mask(offsets, in_word) | is_standalone
    in_token = in_word | is_standalone
    token_counts = np.diff(np.searchsorted(np.flatnonzero(is_token_start), offsets))
    token_bytes = data[in_token]
    return words_from_starts(
        token_bytes, np.flatnonzero(is_token_start[in_token]), token_counts
    )


def words_from_starts(
    data: np.ndarray, starts: np.ndarray, token_counts: np.ndarray
) -> TokenizedTexts:
    """Dictionary-encode the contiguous tokens in `data` that begin at `starts`."""
    encoded = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()), encoded.indices.to_numpy(), token_counts
    )


def sum_per_text(values: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Sum the per-token `values` for each text."""
    sums = np.zeros(
        len(token_counts), np.float64 if values.dtype.kind == "f" else np.int64
    )
    has_tokens = token_counts > 0
    sums[has_tokens] = np.add.reduceat(
        values, lengths_to_offsets(token_counts)[:-1][has_tokens], dtype=sums.dtype
    )
    return sums
