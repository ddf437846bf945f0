import gc
import random
import tracemalloc
import weakref
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendmart.llm import attention
from lendmart.llm.lm_scoring import (
    LanguageModelConfig,
    TokenIndex,
    _prepare_worker,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_near_duplicates,
    plain_words,
)

VOCAB_SIZE = 2304
COUNTS = np.arange(VOCAB_SIZE, 0.0, -1)
BOUNDS = attention.compute_group_bounds(COUNTS)


@pytest.fixture
def weights() -> attention.Weights:
    initial_weights = attention.init_weights(COUNTS, 6, 8, seed=1)
    return {name: values.astype(float) for name, values in initial_weights.items()}


def log10_probability(weights: attention.Weights, tokens: list[int]) -> float:
    windows = attention.make_sliding_windows(
        np.array(tokens), np.array([len(tokens)]), 8, 5
    )
    return attention.ForwardPass(weights, BOUNDS, windows).log10_probabilities().sum()


@given(st.lists(st.integers(1, 40), min_size=1), st.integers(1, 8))
@settings(deadline=None)
def test_windows_score_each_token_once_with_previous_token_as_input(lengths, stride):
    tokens = np.arange(sum(lengths))
    windows = attention.make_sliding_windows(tokens, np.array(lengths), 8, stride)
    expected_inputs = tokens - 1
    expected_inputs[np.cumsum(lengths) - lengths] = attention.START_TOKEN
    assert windows.targets[windows.counted].tolist() == tokens.tolist()
    assert windows.inputs[windows.counted].tolist() == expected_inputs.tolist()


def test_continuation_probabilities_sum_to_prefix_probability(weights):
    """This holds only if attention is causal and both softmax levels are normalized."""
    prefix = [5, 900, 17, 5, 2000, 3, 3, 77, 41]
    log_probs = [
        log10_probability(weights, [*prefix, token]) for token in range(VOCAB_SIZE)
    ]
    marginal_log_prob = log10(np.sum(10.0 ** np.array(log_probs)))
    assert marginal_log_prob == pytest.approx(log10_probability(weights, prefix))


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(0)
    tokens = [5, 900, 17, 5, 2000, 3, 3, 77, 41, 5, 6]
    windows = attention.make_sliding_windows(
        np.array(tokens), np.array([len(tokens)]), 8, 5
    )
    for name, gradient in (
        attention.ForwardPass(weights, BOUNDS, windows).gradients().items()
    ):
        delta = rng.normal(size=gradient.shape) * 1e-6
        low, high = (
            log10_probability(weights | {name: weights[name] + sign * delta}, tokens)
            for sign in (-1, 1)
        )
        assert (low - high) * np.log(10) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def to_float32(weights: attention.Weights) -> attention.Weights:
    return {name: values.astype(np.float32) for name, values in weights.items()}


def test_probabilities_are_normalized_with_piecewise_exponential(weights):
    weights_fp32 = to_float32(weights)
    prefix = [5, 900, 17, 5, 2000, 3, 3, 77, 41]
    tokens = np.array([[*prefix, token] for token in range(VOCAB_SIZE)])
    windows = attention.make_sliding_windows(
        tokens.ravel(), np.full(len(tokens), len(prefix) + 1), 8, 5
    )
    log_probs = np.bincount(
        windows.text,
        attention.ForwardPass(weights_fp32, BOUNDS, windows).log10_probabilities(),
    )
    assert log10(np.sum(10**log_probs)) == pytest.approx(
        log10_probability(weights_fp32, prefix), abs=1e-4
    )


def test_float32_approximates_exact_softmax(weights):
    tokens = np.random.default_rng(0).integers(0, VOCAB_SIZE, 3000)
    windows = attention.make_sliding_windows(tokens, np.array([1, 1999, 1000]), 8, 5)
    exact_pass = attention.ForwardPass(weights, BOUNDS, windows)
    approx_pass = attention.ForwardPass(to_float32(weights), BOUNDS, windows)
    assert approx_pass.log10_probabilities() == pytest.approx(
        exact_pass.log10_probabilities(), rel=0.02
    )
    approx_gradients = approx_pass.gradients()
    for name, gradient in exact_pass.gradients().items():
        assert np.linalg.norm(
            approx_gradients[name] - gradient
        ) < 0.05 * np.linalg.norm(gradient)


def test_batched_results_match_per_window_results(weights):
    tokens = np.random.default_rng(0).integers(0, VOCAB_SIZE, 1500)
    windows = attention.make_sliding_windows(tokens, np.array([1, 999, 500]), 8, 5)
    batched_pass = attention.ForwardPass(weights, BOUNDS, windows)
    window_passes = [
        attention.ForwardPass(weights, BOUNDS, windows.take([i]))
        for i in range(len(windows.text))
    ]
    log_probs = np.concatenate(
        [window_pass.log10_probabilities() for window_pass in window_passes]
    )
    assert batched_pass.log10_probabilities() == pytest.approx(log_probs)
    window_gradients = [window_pass.gradients() for window_pass in window_passes]
    for name, gradient in batched_pass.gradients().items():
        assert np.allclose(gradient, sum(grads[name] for grads in window_gradients))


def test_batch_logits_are_never_fully_materialized():
    counts = np.ones(20_000)
    tokens = np.random.default_rng(0).integers(0, len(counts), 384 * 32)
    windows = attention.make_sliding_windows(tokens, np.array([len(tokens)]), 32, 32)
    bounds = attention.compute_group_bounds(counts)
    forward_pass = attention.ForwardPass(
        attention.init_weights(counts, 6, 32, seed=1), bounds, windows
    )
    tracemalloc.start()
    try:
        forward_pass.gradients()
        forward_pass.log10_probabilities()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(tokens) * np.diff(bounds).min() * np.float32().itemsize


@pytest.mark.parametrize("logits", [1, 700])
def test_results_are_independent_of_tile_size(weights, monkeypatch, logits):
    tokens = np.random.default_rng(0).integers(0, VOCAB_SIZE, 1500)
    windows = attention.make_sliding_windows(tokens, np.array([1, 999, 500]), 8, 5)
    forward_pass = attention.ForwardPass(weights, BOUNDS, windows)
    log_probs = forward_pass.log10_probabilities()
    gradients = forward_pass.gradients()
    monkeypatch.setattr(attention, "_TILE_LOGITS", logits)
    assert forward_pass.log10_probabilities() == pytest.approx(log_probs)
    for name, gradient in forward_pass.gradients().items():
        assert np.allclose(gradient, gradients[name])


@pytest.mark.parametrize("name", ["query", "group", "member"])
def test_large_weights_do_not_overflow(weights, name):
    large_weights = to_float32(weights | {name: weights[name] * 1e4})
    tokens = np.random.default_rng(0).integers(0, VOCAB_SIZE, 500)
    forward_pass = attention.ForwardPass(
        large_weights,
        BOUNDS,
        attention.make_sliding_windows(tokens, np.array([500]), 8, 5),
    )
    log_probs = forward_pass.log10_probabilities()
    assert np.isfinite(log_probs).all() and (log_probs < 0).all()
    assert all(
        np.isfinite(gradient).all() for gradient in forward_pass.gradients().values()
    )


def test_token_ids_sharing_an_index_split_its_probability():
    token_index = TokenIndex(np.random.default_rng(0).integers(0, 50, 9000))
    assert np.bincount(
        token_index.of_id, 10**token_index.log10_shares
    ) == pytest.approx(1)


@pytest.mark.parametrize("seen", [0, 128, 3000, 50_000])
def test_token_ids_seen_in_training_have_unique_indices(seen):
    counts = np.random.default_rng(0).permutation(
        np.arange(seen, seen - 50_000, -1).clip(0)
    )
    token_index = TokenIndex(counts)
    assert (np.bincount(token_index.of_id)[token_index.of_id[counts > 0]] == 1).all()


def test_rare_token_ids_are_distinguishable_as_context():
    token_index = TokenIndex(np.arange(50_000, 0, -1))
    bigrams = token_index.of_id[[40_000, 1, 40_256, 2, 40_000, 2, 40_256, 1]]
    windows = attention.make_sliding_windows(bigrams, np.full(4, 2), 8, 8)
    optimizer = attention.Adam(
        attention.init_weights(token_index.counts, 6, 8, seed=1), 0.03
    )
    for _ in range(50):
        forward_pass = attention.ForwardPass(
            optimizer.weights, token_index.bounds, windows.take([0, 1])
        )
        optimizer.step(forward_pass.gradients())
    log_probs = attention.ForwardPass(
        optimizer.weights, token_index.bounds, windows
    ).log10_probabilities()
    assert log_probs[:2].min() > log_probs[2:].max() + 1


def test_prepare_worker_freezes_existing_objects_but_gc_collects_new_cycles():
    initial_object_count = len(gc.get_objects())
    try:
        _prepare_worker()
        assert len(gc.get_objects()) < initial_object_count / 10
        cycle = Counter()
        cycle["itself"], cycle_ref = cycle, weakref.ref(cycle)
        _prepare_worker()
        del cycle
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()


@pytest.mark.parametrize("modulus", [3, 1])
def test_unigram_baseline_matches_brute_force(spark, modulus):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(0, [5, 50, 200], 10, 0.5),
        *generate_near_duplicates(1, [40_000], 1, 0),
    ]
    tokenized_docs = [[*plain_words(text), None] for text in texts]
    counts = Counter(
        token
        for i, tokens in enumerate(tokenized_docs)
        if i % modulus
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    held_out = F.col("doc_id") % modulus == 0
    rows = collect_by_id(
        score_documents(
            make_documents(spark, texts),
            held_out,
            settings=LanguageModelConfig(phases=1),
        )
    )
    for i, tokens in enumerate(tokenized_docs):
        in_vocab_count = sum(token in counts for token in tokens)
        assert tuple(rows[i])[1:5] == (
            i % modulus == 0,
            len(tokens),
            in_vocab_count,
            counts.total(),
        )
        expected = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert rows[i].base_score == pytest.approx(expected, rel=1e-9, abs=1e-9)
        assert isfinite(rows[i].score) and rows[i].score < 0


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)
    phrases = [
        "the cat sat on the mat",
        "a dog ran in the park",
        "we like green tea",
        "it is late",
    ]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(200)]
    texts[1] = " ".join(rng.sample(texts[0].split(), len(texts[0].split())))
    config = LanguageModelConfig(phases=2, batch_windows=8)
    rows = collect_by_id(
        score_documents(
            make_documents(spark, texts), F.col("doc_id") < 2, settings=config
        )
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[1].score < rows[0].base_score < 2 * rows[0].score
