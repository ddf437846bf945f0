"""Document scoring with a causal self-attention language model trained on the corpus itself.

Training uses local SGD: in each phase, every task trains a copy of the model on its own partition
and Spark averages the weights. Together, the phases cover every training token. A smoothed word
unigram model, with counts from the full training set, provides a baseline score.
"""

import gc
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm import attention
from lendmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    keep_freed_memory,
    lengths_to_offsets,
    split_batches,
)
from lendmart.llm.corpus import select_texts
from lendmart.llm.exchange import GlobalCounts, map_with_global_counts
from lendmart.llm.hashed_words import HashedWords
from lendmart.llm.scratch import store
from lendmart.llm.subwords import SharedTokenizer
from lendmart.llm.words import TokenizedTexts, sum_per_text

SMOOTHING = 0.5

_IDS_BYTES = 2 << 20
_NUM_REDUCERS = 8
_GC_FREEZE_THRESHOLD = 30_000

_WORD_STATS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, known long, logs double, distinct long, "
    "ids binary"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters.

    Scoring windows of `context` subwords advance by `stride`; training windows do not overlap.
    """

    width: int = 16
    context: int = 32
    stride: int = 24
    phases: int = 4
    epochs: int = 1
    batch_windows: int = 192
    learning_rate: float = 0.03
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents whose `doc_id` is not `held_out`, then score all documents.

    Each text is split on ASCII whitespace, has A to Z lowercased, and is terminated by an
    end-of-sequence (EOS) token. A null or empty text consists of the EOS token alone.

    Returns one row per document with `held_out`; `n_tokens`, the word count plus EOS; `n_known`,
    the tokens seen in training; the corpus-wide `train_tokens`; the unigram `base_score`; the
    attention model's `score`; and `n_subwords`. Scores are log10 probabilities and are defined
    even with an empty training set. Other edge cases follow the package's conventions.
    """
    if not 0 < settings.stride <= settings.context:
        raise ValueError("stride must be from 1 to the context length")
    texts = select_texts(docs).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    encoded = _encode_with_baseline(texts, tokenizer)
    train_docs = encoded.filter(~F.col("held_out"))
    token_index = TokenIndex(_count_subwords(train_docs, end_id=tokenizer.size))
    return _score_encoded(
        encoded, token_index, _train(train_docs, token_index, settings), settings
    )


def _prepare_worker() -> None:
    """Retain a reused worker's freed memory and exclude its loaded modules from per-task GC.

    `gc.get_objects` omits frozen objects, so the freeze happens only once. Frozen objects are
    still freed by reference counting unless they are part of a cycle.
    """
    keep_freed_memory()
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _encode_with_baseline(texts: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Encode each text as subword `ids` and compute the unigram baseline columns.

    The baseline identifies words by their 64-bit hashes.
    """

    def count_training_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _prepare_worker()
        words = HashedWords(block["text"])
        is_held_out = np.repeat(block["held_out"].to_numpy(), words.per_text)
        hashes, counts = np.unique(words.hashes, return_counts=True)
        held_out_hashes, held_out_counts = np.unique(
            words.hashes[is_held_out], return_counts=True
        )
        counts[np.searchsorted(hashes, held_out_hashes)] -= held_out_counts
        return hashes, counts

    def compute_word_stats(block: pa.Table, global_counts: GlobalCounts) -> pa.Table:
        _prepare_worker()
        words, hashes = HashedWords(block["text"]).coded()
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        counts = global_counts.of(unique_hashes, 0)[inverse_indices]
        doc_ids = block["doc_id"].to_numpy()
        return pa.table(
            {
                "doc_id": doc_ids,
                "held_out": block["held_out"],
                "n_tokens": words.per_text + 1,
                "known": sum_per_text((counts > 0)[words.codes], words.per_text),
                "logs": sum_per_text(
                    np.log10(counts + SMOOTHING)[words.codes], words.per_text
                ),
                "distinct": np.where(doc_ids == doc_ids.min(), global_counts.owned, 0),
                "ids": _encode_subwords(words, tokenizer),
            }
        )

    word_stats = store(
        map_with_global_counts(
            texts, count_training_words, compute_word_stats, _WORD_STATS_SCHEMA, least=1
        )
    )
    train_token_count = F.when(~F.col("held_out"), F.col("n_tokens"))
    corpus_stats = word_stats.agg(
        F.count(train_token_count), F.sum(train_token_count), F.sum("distinct")
    ).first()
    eos_count, total_tokens, vocab_size = (value or 0 for value in corpus_stats)
    log_total = log10(total_tokens + SMOOTHING * (vocab_size + (eos_count > 0) + 1))
    base_score = (
        F.col("logs") + log10(eos_count + SMOOTHING) - F.col("n_tokens") * log_total
    )
    return word_stats.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + int(eos_count > 0)).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "ids",
    )


class TokenIndex:
    """Maps each subword id seen in training to its own index in the model's vocabulary.

    Unseen ids have no training signal, so they share a final out-of-vocabulary index and split
    its probability evenly.
    """

    def __init__(self, id_counts: np.ndarray):
        self.id_type = np.min_scalar_type(len(id_counts) - 1)
        smoothed_counts = id_counts + SMOOTHING
        num_seen = np.count_nonzero(id_counts)
        rank = np.argsort(np.argsort(-smoothed_counts, kind="stable"))
        # The dtype is signed to hold `attention.START_TOKEN`, and narrow so NumPy uses radix sort.
        self.of_id = np.minimum(rank, num_seen).astype(
            np.min_scalar_type(-num_seen - 1)
        )
        self.counts = np.bincount(self.of_id, smoothed_counts)
        self.bounds = attention.compute_group_bounds(self.counts)
        self.log10_shares = np.log10(smoothed_counts / self.counts[self.of_id])


def _ids(batch: pa.RecordBatch, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["ids"])
    return data.view(id_type), np.diff(offsets) // id_type.itemsize


def _encode_subwords(words: TokenizedTexts, tokenizer: SharedTokenizer) -> pa.Array:
    """Pack each text's subword ids as bytes, followed by an EOS id equal to the tokenizer's size."""
    prefixed_words = pc.binary_join_element_wise("", words.vocabulary, " ")
    end_id = tokenizer.size
    ids, subword_counts = tokenizer.encode(prefixed_words)
    ids = np.append(ids, end_id).astype(np.min_scalar_type(end_id))
    word_encodings = to_binary_array(
        ids, lengths_to_offsets(np.append(subword_counts, 1))
    )
    codes_with_eos = np.insert(
        words.codes, np.cumsum(words.per_text), len(subword_counts)
    )
    data, offsets = flatten_bytes(word_encodings.take(codes_with_eos))
    return to_binary_array(data, offsets[lengths_to_offsets(words.per_text + 1)])


def _count_subwords(encoded: DataFrame, end_id: int) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "ids"):
            yield np.bincount(
                _ids(batch, np.min_scalar_type(end_id))[0], minlength=end_id + 1
            )

    return _sum_vectors(encoded.select("ids"), count_ids, end_id + 1)


def _train(
    train_docs: DataFrame, token_index: TokenIndex, settings: LanguageModelConfig
) -> attention.Weights:
    shape = settings.width, settings.context
    weights = attention.init_weights(token_index.counts, *shape, settings.seed)
    shard = F.pmod(F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(settings.phases))
    total_phases = settings.phases * settings.epochs
    for phase in range(total_phases):
        learning_rate = settings.learning_rate * (1 - phase / total_phases)
        phase_docs = train_docs.filter(shard == phase % settings.phases).select("ids")
        weights = _train_phase(
            phase_docs, token_index, weights, learning_rate, settings
        )
    return weights


def _train_phase(
    docs: DataFrame,
    token_index: TokenIndex,
    weights: attention.Weights,
    learning_rate: float,
    settings: LanguageModelConfig,
) -> attention.Weights:
    """Train one model per partition and return their average, weighted by subword count."""
    context = settings.context

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        _prepare_worker()
        optimizer = attention.Adam(weights, learning_rate)
        num_subwords = 0
        rng = np.random.default_rng(settings.seed)
        for batch in split_batches(batches, "ids", _IDS_BYTES):
            ids, lengths = _ids(batch, token_index.id_type)
            windows = attention.make_sliding_windows(
                token_index.of_id.take(ids), lengths, context, context
            )
            permutation = rng.permutation(len(windows.text))
            for minibatch_indices in np.array_split(
                permutation, -(-len(permutation) // settings.batch_windows)
            ):
                forward_pass = attention.ForwardPass(
                    optimizer.weights,
                    token_index.bounds,
                    windows.take(minibatch_indices),
                )
                optimizer.step(forward_pass.gradients())
            num_subwords += len(ids)
        if num_subwords:
            yield num_subwords * np.concatenate(
                [[1.0], *map(np.ravel, optimizer.weights.values())]
            )

    sizes = [values.size for values in weights.values()]
    total_subwords, *weighted_sums = np.split(
        _sum_vectors(docs, train_partition, 1 + sum(sizes)),
        lengths_to_offsets(sizes) + 1,
    )
    if not total_subwords[0]:
        return weights
    return {
        name: (weighted_sum / total_subwords).reshape(values.shape).astype(values.dtype)
        for (name, values), weighted_sum in zip(weights.items(), weighted_sums)
    }


def _sum_vectors(df: DataFrame, partition_fn, size: int) -> np.ndarray:
    """Sum the vectors that `partition_fn` yields per partition, using a two-level tree reduction."""

    def sum_to_batch(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if (vector := sum(vectors, np.zeros(size))).any():
            yield pa.record_batch({"vector": [vector.tobytes()]})

    def deserialize_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["vector"]
        )

    partial_sums = df.mapInArrow(
        lambda batches: sum_to_batch(partition_fn(batches)), "vector binary"
    )
    partial_sums = partial_sums.repartition(_NUM_REDUCERS)
    partial_sums = partial_sums.mapInArrow(
        lambda batches: sum_to_batch(deserialize_vectors(batches)), "vector binary"
    )
    return sum(deserialize_vectors(partial_sums.toArrow().to_batches()), np.zeros(size))


def _score_encoded(
    encoded: DataFrame,
    token_index: TokenIndex,
    weights: attention.Weights,
    settings: LanguageModelConfig,
) -> DataFrame:
    context = settings.context
    stride = settings.stride

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _prepare_worker()
        for batch in split_batches(batches, "ids", _IDS_BYTES):
            ids, lengths = _ids(batch, token_index.id_type)
            scores = sum_per_text(token_index.log10_shares.take(ids), lengths)
            windows = attention.make_sliding_windows(
                token_index.of_id.take(ids), lengths, context, stride
            )
            log_probs = attention.ForwardPass(
                weights, token_index.bounds, windows
            ).log10_probabilities()
            scores += np.bincount(windows.text, log_probs)
            scored_batch = batch.drop_columns("ids").append_column(
                "score", pa.array(scores)
            )
            yield scored_batch.append_column("n_subwords", pa.array(lengths))

    passthrough_schema = encoded.drop("ids").schema.toDDL()
    return encoded.mapInArrow(
        score_partition, f"{passthrough_schema}, score double, n_subwords long"
    )
