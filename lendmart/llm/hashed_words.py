"""Tokenize texts into 64-bit word hashes, computed directly on the text buffer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendmart.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    mix64,
)
from lendmart.llm.words import TokenizedTexts, is_white_space

# Odd hash multipliers with irregular bits, from the golden ratio and from xxHash.
_PER_BYTE = np.uint64(0x9E3779B97F4A7C15)
_PER_PART = np.uint64(0xC2B2AE3D27D4EB4F)

# Words hashed per batch, chosen so that the arrays fit in the CPU cache.
_HASH_BATCH_WORDS = 1 << 15


class HashedWords:
    """Flat array of word `hashes` and word counts `per_text`, split as in `tokenize_on_whitespace`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        # Separate texts with spaces, and pad the end so that 8 bytes can be read from any word start.
        self._data = np.insert(data, np.pad(offsets, (0, 7), "edge"), ord(" "))
        self._edges = np.flatnonzero(run_start_mask(is_white_space(self._data)))[1:]
        text_starts = offsets + np.arange(len(offsets)) + 1
        self.per_text = np.diff(np.searchsorted(self._edges, text_starts)) // 2
        spans = self._edges.reshape(-1, 2)
        batches = np.array_split(spans, len(spans) // _HASH_BATCH_WORDS + 1)
        self.hashes = np.concatenate(
            [_hash_words(self._data, *batch.T) for batch in batches]
        )

    def coded(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Dictionary-encode the words by hash. Return them and the hash of each vocabulary entry."""
        encoded = pa.array(self.hashes).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        word_indices = np.empty(len(hashes), np.intp)
        word_indices[codes] = np.arange(len(codes))
        words_and_separators = to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        )
        vocabulary = words_and_separators.take(2 * word_indices).view(pa.string())
        return TokenizedTexts(vocabulary, codes, self.per_text), hashes


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing its mixed 8-byte blocks: the first, then the rest from the end."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    excess_bits = 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    hashes = mix64(
        (uint64_view[starts] << excess_bits) + lengths.view(np.uint64) * _PER_BYTE
    )

    long_words = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths.take(long_words) - 1) // 8
    word_indices = long_words.repeat(num_extra_blocks)
    block_indices = concat_ranges(1, num_extra_blocks)
    blocks = (
        uint64_view[ends[word_indices] - 8 * block_indices]
        + block_indices.view(np.uint64) * _PER_PART
    )
    np.add.at(hashes, word_indices, mix64(blocks))
    return hashes
