"""Subword encoding from a `tokenizers` file, cached so each distinct word is tokenized once."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from lendmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from lendmart.llm.words import (
    TokenizedTexts,
    is_white_space,
    sum_per_text,
    words_from_starts,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 1_500_000
_WORDS_PER_CALL = 200

# The character that represents a space in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"
_SPACE_PREFIXED_WORD_PATTERN = r"\A [!-~\x{C0}-\x{7FF}]+\z"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class SharedTokenizer:
    """A tokenizer broadcast to executors. Only the driver needs the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
        self.size = tokenizer.get_vocab_size()
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts`, reusing the worker's encoder and its word cache across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = SubwordEncoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"].encode(texts)


class SubwordEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster."""

    def __init__(self, tokenizer: Tokenizer):
        # Each task has one core, so stop the tokenizer from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_at_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        word_start_ids = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token[0] == _SPACE_MARKER
        ]
        self._begins_word = np.isin(
            np.arange(tokenizer.get_vocab_size()), word_start_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        needs_fallback = np.full(len(texts), not self._splits_at_words)
        text_bytes = flatten_bytes(texts)[0].tobytes()
        for token in self._added:
            if token.encode() in text_bytes:
                needs_fallback |= pc.match_substring(texts, token).to_numpy(
                    zero_copy_only=False
                )
        if not needs_fallback.any():
            return self._piece_by_piece(texts)
        fast_path_ids = to_list_array(
            *self._piece_by_piece(texts.filter(~needs_fallback))
        )
        fallback_ids = pa.array(
            map(self._ids_of, _decode_strings(texts.filter(needs_fallback))),
            fast_path_ids.type,
        )
        all_ids = pa.concat_arrays([fast_path_ids, fallback_ids])
        all_ids = all_ids.take(np.argsort(np.argsort(needs_fallback, kind="stable")))
        return all_ids.flatten().to_numpy(), all_ids.value_lengths().to_numpy().astype(
            np.int64
        )

    def _piece_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pieces) > _MAX_CACHED_PIECES:
            self._forget()
        pieces = _pretokenize(texts)
        vocabulary = pieces.vocabulary
        vocab_idx = pc.index_in(self._pieces, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)

        misses = np.flatnonzero(cache_idx < 0)
        is_word = pc.match_substring_regex(
            vocabulary.take(misses), _SPACE_PREFIXED_WORD_PATTERN
        ).to_numpy(False)
        cache_idx[np.append(misses[is_word], misses[~is_word])] = len(
            self._pieces
        ) + np.arange(len(misses))
        words = vocabulary.take(misses[is_word])
        non_words = vocabulary.take(misses[~is_word])
        new_ids = self._words_at_once(words), self._one_by_one(non_words)
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._pieces = pa.concat_arrays([self._pieces, words, non_words])
        ids = self._ids.take(cache_idx)
        return expand_subword_ids(
            pieces, ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        )

    def _words_at_once(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches to amortise the tokenizer's per-call overhead."""
        data, offsets = flatten_bytes(words)
        texts = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))
        )
        ids = self._one_by_one(texts).flatten().to_numpy()
        return to_list_array(
            ids, np.diff(np.flatnonzero(self._begins_word[ids]), append=len(ids))
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._ids_of, _decode_strings(texts)), self._ids.type, size=len(texts)
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, text: str) -> list[int]:
        """Encode one text with the batch API, the only one that can skip costly offset tracking."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def expand_subword_ids(
    words: TokenizedTexts, ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids and counts of each vocabulary entry into those of each text."""
    starts = lengths_to_offsets(counts).take(words.codes)
    counts = counts.take(words.codes)
    return ids.take(concat_ranges(starts, counts)), sum_per_text(counts, words.per_text)


def _decode_strings(texts: pa.Array) -> list[str]:
    raw = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split where whitespace follows a visible character, a boundary no byte-level token spans.

    Outside ASCII, only two-byte UTF-8 characters from U+00C0 onwards are treated as visible.
    """
    data, offsets = flatten_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_white_space(data[1:])
    # Punctuation after a letter also starts a token; splitting there gives far fewer distinct pieces.
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_lowercase[:-1] & (data[1:] < ord("A"))
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    return words_from_starts(data, starts, np.diff(np.searchsorted(starts, offsets)))
